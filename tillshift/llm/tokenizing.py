"""SentencePiece encoding and decoding, with token offsets into the original text.

Text is normalised by longest match against the model's compiled character map, recording the source offset of
each output byte. The model segments the normalised text, and those offsets map each token back to a byte range
in the original. No shuffle is needed, and each task holds only a few megabytes of text at a time.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillshift.llm.piece_model import SentencePieceModel
from tillshift.llm.toolkit.batches import chunked, iter_rows
from tillshift.llm.toolkit.rows import column, text_or_empty

DEFAULT_MODEL = "piece_bpe_32k.model"
_INT_LIST_TYPE = pa.list_(pa.int32())


def load_model(path: str | None = None) -> SentencePieceModel:
    """Load a model on the driver to be shipped to tasks. Defaults to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
    return SentencePieceModel(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


def encode_pieces(
    docs: DataFrame,
    model: SentencePieceModel,
    text_col: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Add token `ids` and `offsets`. `with_decoded` also adds the `decoded` text, avoiding a second pass.

    The ids match the sentencepiece library's, without BOS or EOS tokens. Token i covers UTF-8 bytes `offsets[i]`
    up to `offsets[i + 1]` of the text. Null or empty text produces no ids and offsets of `[0]`. Invalid UTF-8 is
    first replaced with U+FFFD. Each row is encoded independently, including duplicates.
    """
    output_fields = {"ids": "array<int>", "offsets": "array<int>"} | (
        {"decoded": "string"} if with_decoded else {}
    )

    @F.arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in output_fields.items()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunked(iter_rows(batches), len):
            ids, offsets = zip(*model.encode(texts))
            columns = [pa.array(ids, _INT_LIST_TYPE), pa.array(offsets, _INT_LIST_TYPE)]
            if with_decoded:
                columns.append(pa.array(map(model.decode, ids), pa.string()))
            yield pa.StructArray.from_arrays(columns, list(output_fields))

    encoded = docs.withColumn(
        "ids", encode(F.make_valid_utf8(text_or_empty(text_col)).cast("binary"))
    )
    return encoded.withColumns({name: F.col("ids")[name] for name in output_fields})


def decode_pieces(
    df: DataFrame, model: SentencePieceModel, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids into `decoded`. Null arrays are treated as empty; null or out-of-range ids map to UNK."""
    vocab_size = model.processor.get_piece_size()
    unk_id = model.processor.unk_id()

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in chunked(
            (ids or [] for ids in iter_rows(batches)), len, limit=1 << 20
        ):
            yield pa.array(map(model.decode, id_lists), pa.string())

    valid_ids = F.transform(
        column(ids_col),
        lambda x: F.when(x.between(0, vocab_size - 1), x).otherwise(unk_id),
    )
    return df.withColumn("decoded", decode(valid_ids))
