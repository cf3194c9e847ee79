"""Store a corpus as a table of blocks of a few megabytes for vectorized word processing.

Words and word sequences are identified by 64-bit hashes. A hash depends only on the content, so it
is consistent across tasks without a shared dictionary.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from xxhash import xxh3_64_intdigest

from venuelens.limits import Limit
from venuelens.llm.batches import slices
from venuelens.sources.scratch import materialize_measured

# Maximum bytes of text per block. A larger document gets its own block.
BLOCK_BYTES = Limit("spark.venuelens.llm.blockBytes", 4 << 20)


@dataclass(frozen=True)
class Words:
    """Tokenized texts as one flat array. Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    strings: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace, dropping empty tokens."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = cls(token_lists.flatten(), token_lists.offsets.to_numpy())
        return tokens.only(pc.binary_length(tokens.strings).to_numpy() > 0)

    def only(self, mask: np.ndarray) -> "Words":
        """Filter the words by a boolean mask."""
        return Words(
            self.strings.filter(mask), np.append(0, mask.cumsum())[self.bounds]
        )

    def coded(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words' hashes and the indices."""
        encoded = self.strings.view(pa.binary()).dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        return (
            np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64),
            encoded.indices.to_numpy(),
        )

    def names(self) -> np.ndarray:
        """Return the hash of each word."""
        return np.take(*self.coded())

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.arange(len(self.bounds) - 1).repeat(np.diff(self.bounds))

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        return pc.binary_join(pa.ListArray.from_arrays(self.bounds, self.strings), " ")


def hash_pairs(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine each ordered pair of hashes into one hash, using the SplitMix64 constants."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ mixed >> 31


def store_blocks(
    docs: DataFrame,
    summarize: Callable[[pa.RecordBatch, Words], list[bytes]],
    keep_text: bool,
) -> tuple[DataFrame, int]:
    """Materialize rows with ``text`` and ``part`` as compressed blocks, and count their words.

    Each block has a unique ``block`` id, ``docs`` from a single ``part``, and their ``summary``.
    """
    max_bytes = BLOCK_BYTES.of(docs.sparkSession)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pc.unique(batch["part"]):
                for rows in slices(
                    batch.filter(pc.equal(batch["part"], part)), max_bytes
                ):
                    words = Words.of(rows["text"])
                    payload = _compress(
                        rows if keep_text else rows.drop_columns("text")
                    )
                    columns = [
                        [part],
                        [payload],
                        [summarize(rows, words)],
                        [len(words.strings)],
                    ]
                    yield pa.record_batch(
                        columns, ["part", "docs", "summary", "n_words"]
                    )

    blocks = docs.mapInArrow(
        build_blocks, "part int, docs binary, summary array<binary>, n_words long"
    )
    blocks = blocks.withColumn("block", monotonically_increasing_id())
    blocks, metrics = materialize_measured(
        blocks, "word-blocks", n_words=F.sum("n_words")
    )
    return blocks, metrics["n_words"] or 0


def read_block_documents(block: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    """Deserialize the documents stored in one row of the block table."""
    return pa.ipc.open_stream(block["docs"][0].as_buffer()).read_next_batch()


def _compress(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
