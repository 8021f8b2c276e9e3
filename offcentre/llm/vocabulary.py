"""Load public byte-level vocabularies from BPE rank files."""

import base64
import os
from pathlib import Path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Read a ``.tiktoken`` file and return its tokens indexed by rank, with empty bytes for unused ranks.

    Defaults to the multilingual file in the ``TOKENIZER_DIR`` directory. The file is only needed on
    the machine that submits the job.
    """
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    )
    entries = (
        line.split() for line in vocab_path.read_bytes().splitlines() if line.strip()
    )
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
    if len({token for token in tokens_by_rank.values() if len(token) == 1}) < 256:
        raise ValueError(
            f"{vocab_path} is no byte-level vocabulary: it lacks some single bytes."
        )
    return [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)]
