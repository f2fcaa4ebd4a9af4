"""Byte-level BPE encoding and decoding with a precomputed lexicon of frequent corpus words.

Spark counts words across the corpus. The most frequent are BPE-merged once and compiled into a transducer, which
executors fetch from shared storage and memory-map. Encoding looks up each word and applies merges only on a miss, so
the lexicon affects performance but never the token ids. Texts are not shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.text import chunk_texts, to_valid_utf8, slice_by_cost
from foldwise.llm.transducer import Transducer
from foldwise.llm.vocabulary import Vocabulary
from foldwise.runtime import aggregate, checkpoint, new_scratch_path
from foldwise.sources.filesystem import read_text, write_bytes

LEXICON_WORDS = 200_000
MAX_LEXICON_WORD_LENGTH = 64

# Each distinct word is looked up once per chunk, so chunks are larger than for other text operators.
_CHUNK_BYTES = 2**21


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer defined by a vocabulary and the ``SparkFiles`` name of its lexicon."""

    vocabulary: Vocabulary
    lexicon_file: str

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text yields no ids; added tokens map to their own ids."""

        def encode(texts: pa.Array) -> pa.Array:
            lexicon = Transducer.memory_mapped(SparkFiles.get(self.lexicon_file))
            return pa.concat_arrays(
                [
                    self._encode(chunk.to_pylist(), lexicon)
                    for chunk in chunk_texts(texts, _CHUNK_BYTES)
                ]
            )

        return F.arrow_udf(encode, "ARRAY<INT>")(to_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, skipping null and unknown ids. A null list yields an empty string."""
        return F.arrow_udf(
            lambda id_lists: pa.concat_arrays(list(self.decode_batch(id_lists))),
            "STRING",
        )(ids)

    def decode_batch(self, ids: pa.ListArray) -> Iterator[pa.StringArray]:
        """Decode an Arrow batch in chunks within a task, with the same semantics as :meth:`decode`."""
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        return (
            self.vocabulary.spell(ids[chunk])
            for chunk in slice_by_cost(4 * lengths, _CHUNK_BYTES)
        )

    def _encode(self, texts: list[str], lexicon: Transducer) -> pa.ListArray:
        words, bounds = self.vocabulary.split(texts)
        words = words.dictionary_encode()
        in_lexicon, word_indices, ids = lexicon.look_up(words.dictionary)
        misses = np.flatnonzero(~in_lexicon)
        merged_indices, merged_ids = self.vocabulary.merge(
            words.dictionary.take(misses)
        )
        ids_by_word = _group_ids_by_word(
            np.append(word_indices, misses[merged_indices]),
            np.append(ids, merged_ids),
            len(in_lexicon),
        )
        encoded = ids_by_word.take(words.indices)
        return pa.ListArray.from_arrays(encoded.offsets.take(bounds), encoded.values)


def compile_tokenizer(
    docs: DataFrame, definition_path: str, max_lexicon_words: int = LEXICON_WORDS
) -> Tokenizer:
    """Read a ``tokenizer.json`` and compile a lexicon of at most ``max_lexicon_words`` frequent words in ``docs``.

    The tokenizer can encode any text. Duplicate rows are all counted, and an empty DataFrame contributes no words.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.from_json(read_text(spark, definition_path))
    words = pa.array(frequent_words(docs, vocabulary, max_lexicon_words), pa.binary())
    entries = dict(
        zip(
            words.to_pylist(),
            _group_ids_by_word(*vocabulary.merge(words), len(words)).to_pylist(),
        )
    )
    entries |= {
        token.encode(): [token_id] for token, token_id in vocabulary.added.items()
    }
    path = new_scratch_path(spark, "lexicon") + ".arrow"
    spark.sparkContext.addFile(
        write_bytes(spark, path, Transducer.compile(entries).to_bytes())
    )
    return Tokenizer(vocabulary, path.rpartition("/")[2])


def _group_ids_by_word(
    word_indices: np.ndarray, ids: np.ndarray, n_words: int
) -> pa.ListArray:
    offsets = np.cumulative_sum(
        np.bincount(word_indices, minlength=n_words),
        dtype=np.int32,
        include_initial=True,
    )
    return pa.ListArray.from_arrays(
        offsets, ids[np.argsort(word_indices, kind="stable")]
    )


def frequent_words(docs: DataFrame, vocabulary: Vocabulary, limit: int) -> list[bytes]:
    """Return up to ``limit`` of the most frequent words seen more than once. Ties are kept or dropped together."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
                words, counts = (
                    vocabulary.split(chunk.to_pylist())[0].value_counts().flatten()
                )
                is_short = pc.less_equal(
                    pc.binary_length(words), MAX_LEXICON_WORD_LENGTH
                )
                yield pa.record_batch(
                    {"word": words.cast(pa.string()), "n": counts}
                ).filter(is_short)

    partial_counts = docs.select(to_valid_utf8("text").alias("text")).mapInArrow(
        count_words, "word STRING, n BIGINT"
    )
    counts = checkpoint(
        aggregate(partial_counts, ["word"], "sum(n) AS n").filter("n > 1")
    )
    # Derive the frequency cutoff from a histogram, so partitions send only the selected words to the driver.
    histogram = (
        aggregate(counts, ["n"], "count(*) AS n_words")
        .orderBy(F.desc("n"))
        .limit(limit)
        .collect()
    )
    top_frequencies = [
        row.n
        for row, total in zip(histogram, accumulate(row.n_words for row in histogram))
        if total <= limit
    ]
    if not top_frequencies:
        return []
    return [
        row.word.encode()
        for row in counts.filter(F.col("n") >= top_frequencies[-1])
        .select("word")
        .collect()
    ]
