"""Encode documents as SentencePiece ids with seeded merge dropout, and decode ids back to text."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import column
from riskloom.llm.frames import expand_struct
from riskloom.llm.merge_dropout import PieceVocabulary
from riskloom.llm.words import chunk_slices
from riskloom.session import ship_package
from riskloom.sources.folders import read_bytes

MODEL_FILE = "piece_bpe_32k.model"

_CHUNK_BYTES = 256 << 10
_DECODE_BATCH_SIZE = 256


def default_model() -> str:
    """Return the path of the default model in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise LookupError(
            f"give the path of a SentencePiece model, or set TOKENIZER_DIR to the folder of {MODEL_FILE}"
        )
    return f"{os.environ['TOKENIZER_DIR']}/{MODEL_FILE}"


@lru_cache(maxsize=2)
def _load_vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


@dataclass(frozen=True)
class PieceCodec:
    """BPE tokeniser that skips each candidate merge with probability ``dropout``.

    Dropout is determined by ``seed`` and the document id, so runs are reproducible; change the seed to get a
    different segmentation, e.g. for each epoch. Without dropout the ids match SentencePiece's, except that a
    literal U+2581 uses byte fallback because it would otherwise decode as a space. Encoding is lossless.

    ``model_path`` is a local file or any URI that Spark can read; executors do not need their own copy.
    """

    model_path: str = field(default_factory=default_model)
    dropout: float = 0.1
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.dropout <= 1:
            raise ValueError("dropout must lie between 0 and 1")

    def encode(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        verify: bool = False,
    ) -> DataFrame:
        """Add ``piece_ids`` and ``n_pieces`` to each row, plus a ``lossless`` round-trip flag if ``verify`` is set.

        Overwrites existing columns with these names and requires no shuffle. Texts are not truncated. An empty
        text has no pieces, and a null text has null piece ids and a count of 0. Rows with the same text and
        document id (including null) get the same pieces. Empty input returns an empty DataFrame.
        """
        broadcast_model = self._shared_model(docs.sparkSession)
        dropout = self.dropout

        def encode_chunk(texts: pa.Array, keys: pa.Array) -> pa.Array:
            vocabulary = _load_vocabulary(broadcast_model.value)
            ids = vocabulary.encode(texts, keys.to_numpy().view(np.uint64), dropout)
            fields = {
                "piece_ids": ids,
                "n_pieces": ids.value_lengths().fill_null(0).cast(pa.int64()),
            }
            if verify:
                fields["lossless"] = pc.equal(vocabulary.decode(ids), texts).fill_null(
                    True
                )
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        @F.arrow_udf(
            "piece_ids array<int>, n_pieces long" + ", lossless boolean" * verify
        )
        def encode_pieces(texts: pa.Array, keys: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    encode_chunk(texts[chunk], keys[chunk])
                    for chunk in chunk_slices(texts, _CHUNK_BYTES)
                ]
            )

        text = F.make_valid_utf8(column(text_col).cast("string"))
        return expand_struct(
            docs, encode_pieces(text, F.xxhash64(F.lit(self.seed), column(id_col)))
        )

    def decode(
        self, docs: DataFrame, ids_col: str = "piece_ids", text_col: str = "text"
    ) -> DataFrame:
        """Decode the piece ids in ``ids_col`` into ``text_col``, overwriting any existing column with that name.

        Null input returns null. Control pieces are skipped; unknown ids and invalid UTF-8 sequences become U+FFFD.
        """
        broadcast_model = self._shared_model(docs.sparkSession)

        @F.arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            starts = range(0, max(len(id_lists), 1), _DECODE_BATCH_SIZE)
            return pa.concat_arrays(
                [
                    _load_vocabulary(broadcast_model.value).decode(
                        id_lists.slice(s, _DECODE_BATCH_SIZE)
                    )
                    for s in starts
                ]
            )

        return docs.withColumn(text_col, decode_pieces(column(ids_col)))

    def _shared_model(self, spark: SparkSession) -> Broadcast:
        """Load, validate and broadcast the model. Its size depends only on the vocabulary."""
        ship_package(spark)
        path = str(self.model_path)
        model = read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
        _load_vocabulary(model)
        return spark.sparkContext.broadcast(model)
