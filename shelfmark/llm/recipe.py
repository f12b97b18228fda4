"""Production settings shared by the reports in ``queries.py`` and the corpus pipeline."""

import os

# Weights are assigned round-robin to sources sorted by name.
WEIGHT_CYCLE = (5.0, 2.0, 1.0)

# The mix is 1.5 times the corpus size and uses each document at most twice.
BUDGET_SHARE, MAX_PASSES = 1.5, 2


def get_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary, using the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
