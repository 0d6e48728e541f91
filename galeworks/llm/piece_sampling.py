"""SentencePiece encoding with sampled segmentations, and lossless decoding.

Both are map-only and need no shuffle. The vocabulary is loaded once and serialized with the tasks.
"""

import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from galeworks.llm.batches import map_texts
from galeworks.llm.corpus import text_column
from galeworks.llm.piece_lattice import Vocabulary, sample, decode_pieces
from galeworks.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback, by default from ``TOKENIZER_DIR``.

    A unigram model's scores are log-probabilities. A BPE model only has integer ranks and lists
    its pieces in rank order, so its probabilities are derived from Zipf's law. The model's
    normalization rules are not applied, because decoding could not reverse them.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(model.is_byte(byte_pieces)):
        raise ValueError("Lossless encoding needs a model with byte fallback.")
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = model.get_score(normal_ids)
    if all(score.is_integer() for score in scores):
        harmonic_sum = sum(1 / rank for rank in range(1, len(normal_ids) + 1))
        scores = [
            -math.log(rank * harmonic_sum) for rank in range(1, len(normal_ids) + 1)
        ]
    texts = [text.replace(SPACE_MARKER, " ") for text in model.id_to_piece(normal_ids)]
    return Vocabulary.of(
        dict(zip(normal_ids, zip(texts, scores))), byte_pieces, len(model)
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, sampled ``piece_ids``, ``n_pieces`` and ``lossless`` for each document.

    Sampling depends only on ``doc_id``, ``seed`` and the text, so it is deterministic across task
    retries and partitionings. Use a new ``seed`` to resample for each epoch. An ``alpha`` of 0
    samples segmentations uniformly, while a large value almost always picks the most likely one.
    ``lossless`` confirms that the pieces decode to the original text. An empty text has no pieces;
    a null text has null ``piece_ids`` and an ``n_pieces`` of 0.
    """

    def encode_batch(batch: pa.RecordBatch) -> dict:
        piece_ids = sample(
            vocabulary, batch["text"], batch["key"].to_numpy().view(np.uint64), alpha
        )
        is_lossless = pc.equal(
            decode_pieces(vocabulary, piece_ids), batch["text"].cast(pa.large_binary())
        )
        n_pieces = piece_ids.value_lengths().fill_null(0)
        return {
            "piece_ids": piece_ids,
            "n_pieces": n_pieces,
            "lossless": is_lossless.fill_null(True),
        }

    keyed_df = docs.select(
        "doc_id", xxhash64("doc_id", lit(seed)).alias("key"), text_column()
    )
    schema = "piece_ids array<int>, n_pieces bigint, lossless boolean"
    return map_texts(keyed_df, encode_batch, schema, ["doc_id"])


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``piece_ids``, preserving nulls.

    Control pieces decode to an empty string, and invalid UTF-8 fallback bytes become U+FFFD.
    """

    @arrow_udf("binary")
    def decode_udf(piece_ids: pa.Array) -> pa.Array:
        return decode_pieces(vocabulary, piece_ids).cast(pa.binary())

    return encoded_df.select("doc_id", decode_udf("piece_ids").alias("text")).select(
        "doc_id", text_column()
    )
