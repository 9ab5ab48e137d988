"""Token totals by source, language and tokenizer version, kept up to date by changes.

A change is a document text with a sign: +1 where it enters the corpus, -1
where it leaves; a revised document leaves with its old text and enters with
its new one, and a recount with another tokenizer version enters under that
version. Totals are sums of signed counts, so batches may be applied in any
order. Each batch is one folder under the rollup's path, put in place by a
single rename: a batch that is sent again, or by two writers at once, counts
once, and a batch that stopped half way counts not at all.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepack.llm.common import share
from tablepack.sources.fs import HadoopFS

# How the rank files' vocabularies split a text into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
# Longest text handed to the tokenizer at once; longer ones are cut before a word, where pieces end anyway.
CUT_CHARS = 200_000
_BETWEEN = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")
# White space as the tokenizer understands it, and how much in a row counts as long.
BLANKS = 10_000
_LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % BLANKS)


def _parts(text: str) -> Iterator[tuple[str, bool]]:
    """The text in parts that tokenize as the whole does, and whether a part is a long run of white space.

    Such a run without its last character is one piece to the tokenizer, which
    can't look for its end itself: it would run out of stack.
    """
    start = 0
    for run in _LONG_BLANKS.finditer(text) if len(text) > BLANKS else ():
        for part in _cut(text[start:run.start()]):
            yield part, False
        start = run.end() - (run.end() < len(text))
        yield text[run.start():start], True
    for part in _cut(text[start:]):
        yield part, False


def _cut(text: str) -> Iterator[str]:
    """Parts of about CUT_CHARS, cut before a space that stands between two letters."""
    start = 0
    while len(text) - start > CUT_CHARS:
        cut = _BETWEEN.search(text, start + CUT_CHARS)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def count_tokens(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``tokens`` in place of its text; a null text has none.

    ``rank_file`` holds a byte-pair vocabulary as lines of base64 token and
    rank; it is read once and sent to the tasks.
    """
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}

    def encodings(ranks: dict[bytes, int]):
        import tiktoken

        return [tiktoken.Encoding(name, pat_str=split, mergeable_ranks=ranks, special_tokens={})
                for name, split in (("text", SPLIT_PATTERN), ("blanks", r"\s+"))]

    shared = share(docs.sparkSession, ranks, encodings)
    kept = [c for c in docs.columns if c != text_col]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encodings = shared()
        for batch in batches:
            tokens = [sum(len(encodings[blank].encode_ordinary(p)) for p, blank in _parts(t or "")) for t in batch[text_col]]
            yield batch[kept].assign(tokens=tokens)

    schema = docs.select(kept).withColumn("tokens", F.lit(0).cast("long")).schema
    return docs.select(*kept, text_col).mapInPandas(count, schema)


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the documents ``before`` by ``after`` (both: source, lang, text)."""
    columns = ["source", "lang", "text"]
    return before.select(*columns, F.lit(-1).alias("sign")).unionByName(after.select(*columns, F.lit(1).alias("sign")))


class TokenRollup:
    """Totals kept under ``path``, in a file system the whole cluster shares."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.fs = spark, path.rstrip("/"), HadoopFS(spark)

    def apply(self, batch_id: str, changes: DataFrame, rank_file: str, tokenizer: str) -> bool:
        """Count the changes (sign, source, lang, text) and commit them as one batch.

        Returns False, and changes nothing, where the batch is already there.
        Batch ids are letters, digits, ``_``, ``.`` and ``-``, beginning with a letter or digit.
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", batch_id, re.ASCII):
            raise ValueError(f"not a batch id: {batch_id!r}")
        final = f"{self.path}/batches/{batch_id}"
        if self.fs.exists(final):
            return False
        counted = count_tokens(changes.select("sign", "source", "lang", "text"), rank_file)
        delta = (counted.withColumn("tokenizer", F.lit(tokenizer)).groupBy(*KEYS)
                 .agg(F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")))
        attempt = f"{self.path}/attempts/{batch_id}-{uuid.uuid4().hex}"
        delta.write.parquet(attempt)
        self.fs.mkdirs(f"{self.path}/batches")
        try:
            self.fs.rename(attempt, final)
        except OSError:
            if not self.fs.exists(final):
                raise
            return False
        # Where another writer came first, the rename may have moved this attempt below its folder; it is not read there.
        return not self.fs.exists(f"{final}/{attempt.rpartition('/')[2]}")

    def totals(self) -> DataFrame:
        """Rows source, lang, tokenizer, documents, tokens; groups that no document is left in are gone."""
        schema = "source string, lang string, tokenizer string, documents long, tokens long"
        if not self.fs.list(f"{self.path}/batches"):
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).parquet(f"{self.path}/batches/*").groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0 or tokens <> 0"))
