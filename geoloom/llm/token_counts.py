"""Token counts under a sentencepiece model, without encoding most of the text.

No token holds a space after another sign, so a text falls apart before its
spaces into parts that the model encodes each on its own. Most parts are words
that the vocabulary holds whole. Which of those the model really keeps as one
token is worked out once, from the vocabulary alone; in a text they only need to
be counted, and the model merges the remaining parts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm.sources import kept_in_worker, small_slices, tokenizer_folder
from geoloom.sources.tables import read_table

SPACE = "▁"
PARTS = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Signs that models which change a text before encoding it would not leave alone.
PROBE = " ﬁ  Ａ① é\t\n "
#: Parts whose counts a worker remembers, and the longest one it remembers.
REMEMBERED, LONGEST = 1 << 19, 64


class TokenCounter(dict):
    """Tokens of a part of a text; a part not seen before is merged by the model."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if self.model.normalize(PROBE) != SPACE + PROBE.replace(" ", SPACE) or any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the model changes texts, or its tokens reach across spaces")
        self.whole = frozenset(p for p in pieces if PARTS.fullmatch(p) and self.merged(p) == 1)

    def merged(self, part: str) -> int:
        # The model puts a space before every text, which is the first one of the part.
        return len(self.model.encode(part[1:])) if len(part) > 1 else 1

    def __missing__(self, part: str) -> int:
        count = self.merged(part)
        if len(part) <= LONGEST:
            self[part] = count
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a text; none for a null or empty one."""
        if not text:
            return 0
        parts = PARTS.findall(SPACE + text.replace(" ", SPACE))
        rest = [p for p in parts if p not in self.whole]
        if len(self) > REMEMBERED:
            self.clear()
        return len(parts) - len(rest) + sum(map(self.__getitem__, rest))


def count_tokens(df: DataFrame, model: bytes, text: str = "text", limit: int = 4096) -> DataFrame:
    """Add n_bytes, the text's length in UTF-8, n_tokens and over_limit, whether those are more than ``limit``.

    ``model`` is the content of a sentencepiece file. Begin and end tokens are not
    counted, and names of special tokens in a text are ordinary text. A null text
    counts as empty. Columns of ``df`` with the names of the new ones are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    key = f"token counts {hashlib.sha1(model).hexdigest()}"

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = kept_in_worker(key, lambda: TokenCounter(shared.value))
        for texts in batches:
            yield pa.array([counter.count(t) for part in small_slices(texts) for t in part.to_pylist()], pa.int64())

    # The text may be one of the replaced columns, so both figures are taken from it first.
    return df.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "n_tokens": count(F.col(text))}) \
        .withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 4096 tokens."""
    with open(f"{tokenizer_folder(tokenizers)}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    return count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), model).drop("text")
