"""Per-document text statistics used by the quality rules."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.arrays import (
    TokenizedTexts,
    apply_in_chunks,
    duplicate_masks,
    hash_spans,
    to_struct_array,
)
from larder.llm.columns import with_struct_fields
from larder.session import register_pickle_by_value

register_pickle_by_value(__name__)

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that the text has twice or more, the first included",
    "n_lines": "lines with a word",
    "n_letter_words": "words with a letter; every character beyond ASCII counts as one",
    "n_plain_words": "words with a letter and no symbol",
    "n_punctuation": "ASCII punctuation marks, symbols included",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_stops": "full stops, question marks and exclamation marks",
}
REPEAT_WINDOW = 3

BYTE_CLASSES = {
    "symbol": b"#*$%&|<>",
    "letter": string.ascii_letters.encode() + bytes(range(0xC0, 0x100)),
    "continuation": bytes(range(0x80, 0xC0)),
    "punctuation": string.punctuation.encode(),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "stop": b".?!",
}
BYTE_CLASS_FLAGS = {byte_class: 1 << bit for bit, byte_class in enumerate(BYTE_CLASSES)}
BYTE_TO_FLAGS = bytes(
    sum(
        BYTE_CLASS_FLAGS[byte_class]
        for byte_class in BYTE_CLASSES
        if byte in BYTE_CLASSES[byte_class]
    )
    for byte in range(256)
)


def with_signals(documents: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` as long columns, computed over the full ``text``. All are 0 for a null or empty text."""
    return with_struct_fields(
        documents,
        apply_in_chunks(
            _compute_signals, ", ".join(f"{name} long" for name in SIGNALS), "text"
        ),
    )


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts(texts)
    text_bytes = words.data.tobytes()
    byte_flags = np.frombuffer(text_bytes.translate(BYTE_TO_FLAGS), np.uint8)
    word_flags = np.bitwise_or.reduceat(byte_flags, words.starts)

    def count_bytes(byte_class: str) -> np.ndarray:
        return np.diff(
            np.flatnonzero(byte_flags & BYTE_CLASS_FLAGS[byte_class] != 0).searchsorted(
                words.offsets
            )
        )

    window_starts = words.windows(REPEAT_WINDOW)
    ngram_keys = hash_spans(
        words.hashes(), window_starts, window_starts + REPEAT_WINDOW
    ) + words.owners[window_starts].astype(np.uint64)
    bounds = zip(words.offsets, words.offsets[1:])
    lines_per_text = [
        [line for line in text_bytes[start:end].split(b"\n") if line.strip()]
        for start, end in bounds
    ]
    return to_struct_array(
        n_words=words.counts,
        word_chars=words.per_text(words.ends - words.starts)
        - count_bytes("continuation"),
        n_symbols=count_bytes("symbol"),
        n_dup_lines=np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        n_repeat_words=words.per_text(
            words.covered_by(
                window_starts[duplicate_masks(ngram_keys)[0]], REPEAT_WINDOW
            )
        ),
        n_lines=np.array([len(lines) for lines in lines_per_text]),
        n_letter_words=words.per_text(word_flags & BYTE_CLASS_FLAGS["letter"] != 0),
        n_plain_words=words.per_text(
            word_flags & (BYTE_CLASS_FLAGS["letter"] | BYTE_CLASS_FLAGS["symbol"])
            == BYTE_CLASS_FLAGS["letter"]
        ),
        n_punctuation=count_bytes("punctuation"),
        n_capitals=count_bytes("capital"),
        n_digits=count_bytes("digit"),
        n_stops=count_bytes("stop"),
    )
