"""Count WordPiece tokens per document in linear time, without materializing the tokens."""

import json
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from matchflow.llm.columns import document_text
from matchflow.llm.frames import with_struct_fields
from matchflow.llm.kernels import word_pieces

_WORD_START_PREFIX = "▁"
_CONTINUATION_PREFIX = "##"


class Vocabulary(NamedTuple):
    """Word-initial and continuation pieces, with their prefixes removed.

    An empty string in ``starts`` represents a token that only marks the start of a word.
    """

    starts: list[str]
    continuations: list[str]


def _partition_by_prefix(pieces: list[str], prefix: str) -> tuple[list[str], list[str]]:
    stripped = [
        piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)
    ]
    return stripped, [
        piece for piece in pieces if piece and not piece.startswith(prefix)
    ]


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a vocabulary from a WordPiece ``.txt`` or ``.json`` file or a SentencePiece ``.model``.

    The file is read on the driver; executors do not need access to it.
    """
    path = Path(path)
    if path.suffix == ".model":
        model = SentencePieceProcessor(model_file=str(path))
        special_token_checks = (model.is_control, model.is_unknown, model.is_byte)
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        ]
        return Vocabulary(
            *_partition_by_prefix(model.id_to_piece(ids), _WORD_START_PREFIX)
        )
    content = path.read_text(encoding="utf-8")
    prefix = _CONTINUATION_PREFIX
    if path.suffix == ".json":
        model = json.loads(content)["model"]
        if not (prefix := model.get("continuing_subword_prefix")):
            raise ValueError(f"{path} does not mark the pieces that continue a word.")
        content = "\n".join(model["vocab"])
    continuations, starts = _partition_by_prefix(content.split("\n"), prefix)
    return Vocabulary(starts, continuations)


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, split_punctuation: bool = False
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to each document, without a shuffle.

    Words are split on ASCII whitespace. With ``split_punctuation``, each punctuation mark also
    counts as a word. Case and accents are preserved. Words are tokenized by greedy longest match;
    a word that cannot be tokenized is unknown and counts as one token.

    Null or empty text has counts of 0. There is no limit on text or word length. Each row is
    counted independently, so IDs may be null or duplicated. Existing columns with an output
    column's name are replaced and all others pass through. Empty input returns an empty DataFrame.
    """
    automaton = word_pieces.Automaton(
        *(map(str.encode, pieces) for pieces in vocabulary)
    )
    count_udf = F.arrow_udf(
        lambda texts: word_pieces.count_tokens_batch(texts, automaton),
        "n_words bigint, n_tokens bigint, n_unknown bigint",
    )
    text = document_text()
    if split_punctuation:
        text = F.regexp_replace(text, r"[\p{P}\p{Punct}]", " $0 ")
    return with_struct_fields(documents, count_udf(text.cast("binary")))
