"""SentencePiece encoding and decoding through tables of distinct chunks.

The library marks every space (and the start of a text) with U+2581. In a
model whose pieces hold that marker at their start only, no piece crosses
from a character to a following marker, so a text falls into chunks that are
segmented independently: a run of markers and the characters after it. Most
chunks are words that recur all the time. Each batch segments every distinct
chunk once and joins the ids back by position.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.tokens import slices
from ticketlake.session import ship_package

MARK = "▁"


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _load(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def read_model(path: str) -> bytes:
    """The model file's bytes, checked for what the chunk table relies on.

    Raises ValueError for a model whose pieces can cross a marker, or whose
    text is normalised beyond marking spaces.
    """
    from sentencepiece import sentencepiece_model_pb2

    with open(path, "rb") as f:
        model = f.read()
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = spec.normalizer_spec
    if any(MARK in p.piece.lstrip(MARK) for p in spec.pieces) or spec.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("pieces of this model cross white-space markers")
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (
            rules.add_dummy_prefix and rules.escape_whitespaces):
        raise ValueError("this model normalises text; chunks cannot be cut from the raw text")
    return model


def chunks(text: str) -> list[str]:
    """The text's chunks, each without its first marker."""
    parts = text.split(" ")
    if "" not in parts:
        return parts
    out, spaces = [], 0
    for part in parts[:-1]:
        if part:
            out.append(" " * spaces + part)
            spaces = 0
        else:
            spaces += 1
    return out + [" " * spaces + parts[-1]] if text else []


def encode_texts(texts: pa.Array, processor) -> pa.ListArray:
    """The ids of every text; null counts as empty."""
    counts, words = [0], []
    for text in texts.to_pylist():
        words += chunks((text or "").replace(MARK, " "))
        counts.append(len(words))
    coded = pa.array(words, pa.string()).dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    segmented = processor.encode(distinct, num_threads=1)
    if "" in distinct:  # a single marker at the end of a text; the library sees no text there
        segmented[distinct.index("")] = [processor.piece_to_id(MARK)]
    found = pa.array(segmented, pa.list_(pa.int32())).take(coded.indices)
    bounds = np.asarray(found.offsets)[counts]
    return pa.ListArray.from_arrays(pa.array(bounds - bounds[0], pa.int32()), found.flatten())


def _surfaces(processor) -> pa.Array:
    """What each piece adds to a text, as bytes."""
    out = []
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        out.append(bytes([int(piece[3:5], 16)]) if processor.is_byte(i)
                   else b"" if processor.is_control(i) else piece.replace(MARK, " ").encode())
    return pa.array(out, pa.binary())


def decode_ids(ids: pa.ListArray, processor, surfaces: pa.Array) -> pa.Array:
    """The text of every list of ids; null counts as empty."""
    ids = pc.fill_null(ids, pa.scalar([], ids.type))
    flat = ids.flatten()
    pieces = surfaces.take(flat)
    starts = np.asarray(ids.offsets).astype(np.int64) - ids.offsets[0].as_py()
    at = np.frombuffer(pieces.buffers()[1], np.int32, len(pieces) + 1)[starts]
    raw = pieces.buffers()[2]
    view = memoryview(raw) if raw else b""
    odd = np.zeros(len(flat) + 1, np.int64)
    special = [processor.unk_id(), *(i for i in (processor.bos_id(), processor.eos_id(), processor.pad_id()) if i >= 0)]
    np.cumsum(np.isin(np.asarray(flat), special), out=odd[1:])
    out = []
    for row, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
        text = None
        if odd[starts[row]] == odd[starts[row + 1]]:
            try:
                text = str(view[a:b], "utf-8")
            except UnicodeDecodeError:
                text = None
        if text is None:  # special pieces, or bytes that are no text
            text = processor.decode(ids[row].as_py())
        elif text.startswith(" "):
            text = text[1:]
        out.append(text)
    return pa.array(out, pa.string())


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """doc_id and ``ids array<int>`` of every row of ``docs`` (doc_id, text), in whole texts.

    The ids are those of the library's ``encode`` without begin or end ids.
    Null and empty texts have no ids; repeated rows and null doc_ids are kept.
    """
    model = read_model(model_path or default_model())
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _load(model)
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), encode_texts(texts, processor)], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``, as the library's ``decode`` gives it; null ids give ''."""
    model = read_model(model_path or default_model())
    ship_package(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _load(model)
        surfaces = _surfaces(processor)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, decode_ids(part.column(1), processor, surfaces)], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")
