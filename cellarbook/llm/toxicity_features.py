"""Dense feature extraction and lexicon learning for abusive language detection.

No fixed word list fits every language and community, so the lexicon is learned from labelled documents. It holds the
words and stems that occur almost only in toxic ones, in three evidence tiers, and is seeded with a short English list.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    desc,
    explode,
    lit,
    log,
    posexplode,
    when,
)

from cellarbook.llm.batches import (
    BlockFunction,
    BoundedCache,
    with_text_derived_columns,
    map_characters,
    compute_offsets,
)

FEATURES = (
    "weak_density",
    "fair_density",
    "strong_density",
    "second_person_rate",
    "shouted_word_rate",
    "obfuscated_word_rate",
    "strong_hits",
    "most_hits_in_a_passage",
    "addressed_hit_rate",
    "second_person_closeness",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
)

# Common English insults and profanity.
SEED_WORDS = tuple(
    """arsehole asshole bastard bitch cretin cunt dickhead dimwit douchebag dumbass fuck fucker fucking halfwit idiot
    imbecile jackass lowlife moron motherfucker nitwit scum scumbag shithead slut stupid twat wanker whore""".split()
)
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    """you your yours yourself yourselves you're u ur du dich dir dein deine euch euer
    tu toi ton tes vous votre vos tú tus contigo usted ustedes vosotros""".split()
)
# Minimum log-likelihood ratios for the weak, fair and strong evidence tiers.
TIER_THRESHOLDS = (4, 8, 14)
MAX_LEXICON_TERMS = 5_000
STEM_LETTERS = 6
PROXIMITY_WINDOW_WORDS = 4
PASSAGE_WORDS = 100

# Maps each term to its tier, from 1 to 3. Stems end in a hyphen.
Lexicon = Mapping[str, int]

# Digits and symbols commonly substituted for letters.
_LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")
_STRIP_CHARS = string.punctuation + "¡¿«»„“”‘’…"
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")
_OBFUSCATION_PATTERN = re.compile(r"[^\W\d_][0-9@$!*#]+[^\W\d_]|^(?:\w[._-]){2,}\w$")
# Each word has a bitmask with one bit for each of the first six features.
_FAIR = 2
_STRONG = 4
_ADDRESS = 8
_SHOUTED = 16
_OBFUSCATED = 32
_FLAG_BITS = (np.arange(64)[:, None] >> np.arange(6)) & 1
_OTHER, _SMALL, _CAPITAL, _PUNCTUATION, _EXCLAMATION = range(5)


def with_features(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add or replace ``features``: the values of :data:`FEATURES` for the full text, all 0 if it is null or empty."""

    def make_feature_extractor() -> BlockFunction:
        get_flags = BoundedCache(
            lambda token: _compute_token_flags(token, lexicon)
        ).__getitem__

        def extract_features(block: list[bytes]) -> list[list[list[float]]]:
            texts = [text.decode(errors="replace") for text in block]
            classes = np.split(
                map_characters("".join(texts), _classify_character, np.uint8),
                compute_offsets(texts)[1:-1],
            )
            flags = (
                np.frombuffer(bytes(map(get_flags, text.split())), np.uint8)
                for text in texts
            )
            return [
                [
                    _compute_word_features(words) + _compute_character_features(chars)
                    for words, chars in zip(flags, classes)
                ]
            ]

        return extract_features

    return with_text_derived_columns(
        documents, {"features": pa.list_(pa.float64())}, make_feature_extractor
    )


def learn_lexicons(
    sample: DataFrame,
    toxic_rate: float,
    num_folds: int,
    seed_words: Sequence[str] = SEED_WORDS,
) -> list[Lexicon]:
    """Learn one lexicon per held-out fold, followed by one from all rows, using ``text``, ``label`` and ``fold``.

    A term must occur in at least two toxic documents, and the toxic rate of its documents must be at least halfway
    between ``toxic_rate`` and 1. The highest-scoring terms are kept, on average at most :data:`MAX_LEXICON_TERMS` per
    lexicon.
    """

    def make_term_extractor() -> BlockFunction:
        get_terms = BoundedCache(
            lambda token: _extract_terms(_normalize_token(token)[0])
        ).__getitem__

        def extract_distinct_terms(text: bytes) -> list[str]:
            return list(
                set().union(*map(get_terms, set(text.decode(errors="replace").split())))
            )

        return lambda block: [list(map(extract_distinct_terms, block))]

    def sum_out_of_fold(value: Column) -> Column:
        return array(
            *(
                F.sum(when(col("fold") != fold, value).otherwise(0))
                for fold in range(num_folds + 1)
            )
        )

    def log_ratio(count: Column, base_rate: float) -> Column:
        return when(count > 0, count * log(count / (col("all") * base_rate))).otherwise(
            0
        )

    evidence = log_ratio(col("toxic"), toxic_rate) + log_ratio(
        col("all") - col("toxic"), 1 - toxic_rate
    )
    top_terms = (
        with_text_derived_columns(
            sample, {"terms": pa.list_(pa.string())}, make_term_extractor
        )
        .select(explode("terms").alias("term"), "label", "fold")
        .groupBy("term")
        .agg(
            sum_out_of_fold(col("label")).alias("toxic"),
            sum_out_of_fold(lit(1)).alias("all"),
        )
        .where(col("toxic")[num_folds] >= 2)
        .select(
            "term", posexplode(arrays_zip("toxic", "all")).alias("lexicon", "counts")
        )
        .select("term", "lexicon", "counts.*")
        .where(
            (col("toxic") >= 2) & (col("toxic") >= col("all") * (1 + toxic_rate) / 2)
        )
        .withColumn("evidence", evidence)
        .where(col("evidence") >= TIER_THRESHOLDS[0])
        .orderBy(desc("evidence"), "term", "lexicon")
        .limit(MAX_LEXICON_TERMS * (num_folds + 1))
    )
    lexicons = [
        dict.fromkeys(seed_words, len(TIER_THRESHOLDS)) for _ in range(num_folds + 1)
    ]
    for index, term, score in top_terms.select("lexicon", "term", "evidence").collect():
        lexicons[index].setdefault(
            term, sum(score >= threshold for threshold in TIER_THRESHOLDS)
        )
    return lexicons


def _normalize_token(token: str) -> tuple[str, bool]:
    """Return the normalised word and whether the token was obfuscated, as in "id1ot", "i.d.i.o.t" or "idiooot"."""
    word = token.lower().strip(_STRIP_CHARS)
    if (
        _REPEATED_CHAR_PATTERN.search(word)
        or not word.isalpha()
        and _OBFUSCATION_PATTERN.search(word)
    ):
        return (
            _REPEATED_CHAR_PATTERN.sub(
                r"\1", "".join(filter(str.isalpha, word.translate(_LEETSPEAK_MAP)))
            ),
            True,
        )
    return word, False


def _extract_terms(word: str) -> tuple[str, ...]:
    return (word, word[:STEM_LETTERS] + "-") if len(word) >= STEM_LETTERS else (word,)


def _compute_token_flags(token: str, lexicon: Lexicon) -> int:
    word, is_obfuscated = _normalize_token(token)
    tier = max(lexicon.get(word, 0), lexicon.get(word[:STEM_LETTERS] + "-", 0))
    is_all_caps = len(word) > 1 and token.isupper()
    return (
        (1 << tier) - 1
        | _ADDRESS * (word in SECOND_PERSON)
        | _SHOUTED * is_all_caps
        | _OBFUSCATED * is_obfuscated
    )


def _compute_word_features(flags: np.ndarray) -> list[float]:
    counts = np.bincount(flags, minlength=len(_FLAG_BITS)) @ _FLAG_BITS
    num_words = max(len(flags), 1)
    hits = np.flatnonzero(flags & _FAIR)
    max_passage_hits = 0
    addressed_rate = 0
    closeness = 0
    if len(hits):
        max_passage_hits = (
            np.searchsorted(hits, hits + PASSAGE_WORDS) - np.arange(len(hits))
        ).max()
        pronouns = np.concatenate(
            [[-np.inf], np.flatnonzero(flags & _ADDRESS), [np.inf]]
        )
        next_indices = np.searchsorted(pronouns, hits)
        gaps = np.minimum(
            pronouns[next_indices] - hits, hits - pronouns[next_indices - 1]
        )
        addressed_rate = np.count_nonzero(gaps <= PROXIMITY_WINDOW_WORDS) / num_words
        closeness = 1 / max(gaps.min(), 1)
    return np.append(
        counts / num_words,
        [
            np.count_nonzero(flags & _STRONG),
            max_passage_hits,
            addressed_rate,
            closeness,
        ],
    ).tolist()


def _compute_character_features(classes: np.ndarray) -> list[float]:
    _, lowercase, uppercase, punctuation, exclamation = np.bincount(
        classes, minlength=5
    ).tolist()
    length = max(len(classes), 1)
    return [
        uppercase / max(lowercase + uppercase, 1),
        (punctuation + exclamation) / length,
        exclamation / length,
    ]


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _CAPITAL if character.isupper() else _SMALL
    if character in "!?¡¿":
        return _EXCLAMATION
    return _PUNCTUATION if unicodedata.category(character)[0] in "PS" else _OTHER
