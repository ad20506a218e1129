"""Production parameters shared by the queries and the corpus pipeline stages."""

from __future__ import annotations

import os
from pathlib import Path

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
BUDGET_FRACTION = 1.0
MAX_COPIES = 3

MIN_REVISIT_BYTES = 0

# (num_folds, fold_index): a document is held out when crc32(id) % num_folds == fold_index.
SCORING_FOLD = (10, 0)
LANGUAGE_FOLD = (4, 2)
# Predictions below this probability are ambiguous, e.g. noise or an even mix of several languages.
MIN_LANGUAGE_SCORE = 0.4

MIN_COSINE = 0.98

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

QUERY_ID_STEP = 20
NEIGHBOURS = 20

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of vocabulary file ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, name)
