"""Locate pretrained tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from cellarbook.errors import InputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of the file ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable.

    Only the submitting machine needs the file. Its content is sent to the executors.
    """
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise InputError(f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    path = Path(folder, name)
    if not path.is_file():
        raise InputError(f"There is no tokenizer file {path}")
    return path
