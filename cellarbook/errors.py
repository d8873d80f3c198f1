"""User-facing exceptions raised by jobs."""


class InputError(Exception):
    """An input is missing, unreadable or out of order. The message names the file or folder."""


class ConcurrentCommitError(Exception):
    """Another writer committed to the same store first."""


class IntegrityError(Exception):
    """A load's output failed post-write validation and was not published."""
