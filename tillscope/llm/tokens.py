"""Token ids in flat binary files that training jobs map into memory.

A folder holds one pair of files per shard, in ascending document order:

* ``<shard>.bin``: the ids of all its documents one after another, as little-endian unsigned integers of
  16 bits, or of 32 if the vocabulary needs them, each document closed by an end id;
* ``<shard>.idx``: an array of 64-bit integers with a first row (documents, bytes of an id) and then, per
  document, its id and the number of tokens up to its end.

A manifest names the shards with their sizes.  Running sums over it give each shard's place in the whole.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.common import NO_ID, saved
from tillscope.session import scratch_path

CACHED_WORDS = 1_500_000
MARKS = ".,;:!?"


def mounted(uri: str) -> str:
    """The path of a shared folder that every machine has mounted; other stores can't be mapped into memory."""
    if "://" in uri and not uri.startswith("file://"):
        raise ValueError(f"token files are mapped into memory and need a mounted folder, not {uri}")
    return uri.removeprefix("file://").removeprefix("file:")


@cache
def word_encoder(tokenizer_file: str, special_names: bool) -> tuple[Callable[[list[str]], list[bytes]], np.dtype]:
    """A function from texts to their ids as bytes, equal to encoding each text whole, and the type of an id.

    The tokenizer never joins characters across a single space between two words, so words are encoded
    once with their leading space and remembered.  Texts with other blanks beside a space are encoded
    whole.  Special tokens' names in a text are ordinary text.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = not special_names
    id_type = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
    known: dict[str, bytes] = {}
    marks: dict[str, bytes] = {}

    def fresh(texts: list[str]) -> list[bytes]:
        return [array(id_type.char, e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > CACHED_WORDS:
            known.clear()
        split = [text.split(" ") for text in texts]
        found = [list(map(known.get, words[1:])) for words in split]
        new = {w for words, ids in zip(split, found) if None in ids for w, i in zip(words[1:], ids) if i is None}
        new = {w: w.rstrip(MARKS) for w in new if w and not w[0].isspace() and not w[-1].isspace()}
        new = {w: bare if bare[-1:].isalpha() else w for w, bare in new.items()}
        if bare := [w for w in set(new.values()) if w not in known]:
            known.update(zip(bare, fresh([" " + w for w in bare])))
        if unseen := {w[len(bare) :] for w, bare in new.items()} - marks.keys():
            marks.update(zip(unseen, fresh(list(unseen))))
        known.update({w: known[bare] + marks[w[len(bare) :]] for w, bare in new.items() if w != bare})
        out = []
        for text, words, ids, opening in zip(texts, split, found, fresh([words[0] for words in split])):
            if None in ids:
                ids = [known.get(w) if i is None else i for w, i in zip(words[1:], ids)]
            apart = None not in ids and not (ids and words[0][-1:].isspace())
            out.append(opening + b"".join(ids) if apart else fresh([text])[0])
        return out

    return encode, id_type


def write_tokens(
    documents: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None, special_names: bool = False
) -> DataFrame:
    """Encode every whole ``text`` and write the files in ascending ``doc_id`` order; returns the manifest.

    NULL texts count as empty and hold only the end id.  NULL ids come first, as the least 64-bit integer in
    the index.  A text that contains the name of a special token, such as the vocabulary's end of text, is ordinary text
    unless ``special_names`` is set; a corpus from outside could otherwise end documents early.  The manifest has one row per shard: ``shard``, ``path`` (without ending), ``n_docs``, ``n_tokens`` and ``base``, the number of
    tokens in all shards before it.  A task writes under a name of its own, and the manifest lists the
    files of finished tasks only, so lost executors and repeated tasks do no harm.
    """
    folder = mounted(folder or scratch_path(documents.sparkSession, "tokens"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.makedirs(folder, exist_ok=True)
        shard = TaskContext.get().partitionId()
        path, (encode, id_type) = f"{folder}/{shard:06d}-{uuid.uuid4().hex[:8]}", word_encoder(tokenizer_file, special_names)
        end, index, offset = np.array([end_id], id_type).tobytes(), [], 0
        with open(f"{path}.bin", "wb") as out:
            for batch in batches:
                for start in range(0, len(batch), 256):
                    part = batch.iloc[start : start + 256]
                    ids = [x + end for x in encode(part["text"].tolist())]
                    ends = offset + np.cumsum([len(x) // id_type.itemsize for x in ids])
                    out.write(b"".join(ids))
                    index.append(np.column_stack([part["doc_id"].to_numpy(np.int64), ends]).astype("<i8"))
                    offset = int(ends[-1])
        if index:
            rows = np.concatenate(index)
            np.concatenate([np.array([[len(rows), id_type.itemsize]], "<i8"), rows]).tofile(f"{path}.idx")
            yield pd.DataFrame({"shard": [shard], "path": [path], "n_docs": [len(rows)], "n_tokens": [offset]})

    ordered = documents.select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    ).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = saved(ordered.mapInPandas(write, "shard long, path string, n_docs long, n_tokens long"), "token-manifest")
    return written.withColumn("base", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens"))


def read_tokens(manifest: DataFrame, docs_at_once: int = 1000) -> DataFrame:
    """Read the files back: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are the document's ids, end id included, as little-endian unsigned integers of 32 bits.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (row for batch in batches for row in batch.itertuples()):
            index = np.memmap(f"{shard.path}.idx", "<i8", "r").reshape(-1, 2)
            count, id_size = index[0]
            ids = np.memmap(f"{shard.path}.bin", f"<u{id_size}", "r")
            for start in range(1, count + 1, docs_at_once):
                rows = index[start : start + docs_at_once]
                ends = rows[:, 1]
                starts = np.concatenate([[index[start - 1, 1] if start > 1 else 0], ends[:-1]])
                yield pd.DataFrame({
                    "doc_id": rows[:, 0].copy(),
                    "start": shard.base + starts,
                    "n_tokens": ends - starts,
                    "ids": [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)],
                })

    spread = manifest.repartition("shard")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary").withColumn(
        "doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
    )
