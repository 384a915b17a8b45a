"""Numbers of tokens per text, by a broadcast table of frequent pre-tokens and worker caches."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.pretokens import LONGEST_KEY, WordTokenizer, worker_tokenizer
from ledgerline.llm.sampling import bounded_sample

SAMPLE_DOCUMENTS = 4_000
FREQUENT = 50_000


def frequent_lengths(docs: DataFrame, spec: bytes, key: str = "doc_id", text: str = "text",
                     sample: int = SAMPLE_DOCUMENTS, size: int = FREQUENT) -> dict[str, int]:
    """Numbers of tokens of at most `size` frequent pre-tokens.

    The pre-tokens are those seen most often in about `sample` documents. The
    table saves work only: a pre-token outside it is encoded when it is met.
    The sampled texts go to four tasks, which return `size` pre-tokens each at most:
    nothing is shuffled by pre-token, and the driver gets a bounded table.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, seen = worker_tokenizer(spec), Counter()
        for batch in batches:
            for x in batch[text]:
                seen.update(tokenizer.pretokens(x))
        top = [(w, n) for w, n in seen.most_common(size) if len(w) <= LONGEST_KEY]
        yield pd.DataFrame(top, columns=["word", "n"])

    texts = bounded_sample(docs.select(key, text), sample).where(F.col(text).isNotNull()).select(text)
    total: Counter = Counter()
    for word, n in texts.repartition(4).mapInPandas(count, "word string, n long").toLocalIterator():
        total[word] += n
    tokenizer = WordTokenizer(spec)
    return {w: len(tokenizer.word_ids(w)) for w, _ in total.most_common(size)}


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> Column:
    """A column with the number of tokens of `text`, for use on `docs`.

    `tokenizer_file` is a JSON file of the tokenizers library. The driver reads
    it and broadcasts it with the table of frequent pre-tokens; both have a fixed
    size. Counts equal the library's for whole texts, without added special
    tokens. A null or empty text has none.
    """
    spec = Path(tokenizer_file).read_bytes()
    table = json.dumps(frequent_lengths(docs, spec, key, text)).encode()
    shared = docs.sparkSession.sparkContext.broadcast(worker_tokenizer(spec, table))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = shared.value
        for texts in batches:
            yield pd.Series([tokenizer.count(x) if x else 0 for x in texts], dtype="int64")

    return counted(F.col(text))
