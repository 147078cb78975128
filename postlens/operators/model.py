"""Sub-word encoding and batched model inference on executors.

Encoding uses the ``tokenizers`` WordPiece model inside an Arrow-batched
pandas UDF: each task builds the tokenizer once from a vocabulary shipped in
the closure (size-checked when it is read) and encodes whole batches.

A model is supplied as a *loader*: a picklable function that returns a
``predict(input_ids, attention_mask) -> logits`` callable working on NumPy
arrays.  The loader runs once per Python worker and its result is cached, so
weights are loaded per executor, not per row or per batch.  An ONNX export
plugs in through :func:`onnx_loader`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEQ_LEN = 100
MAX_WORD_CHARS = 100

Predict = Callable[[np.ndarray, np.ndarray], np.ndarray]
Loader = Callable[[], Predict]

_WORKER_CACHE: dict[object, object] = {}


def _tokenizer(vocab: dict[str, int]):
    from tokenizers import Tokenizer
    from tokenizers.models import WordPiece
    from tokenizers.pre_tokenizers import WhitespaceSplit

    tok = Tokenizer(WordPiece(vocab=vocab, unk_token="[UNK]", max_input_chars_per_word=MAX_WORD_CHARS,
                              continuing_subword_prefix="##"))
    tok.pre_tokenizer = WhitespaceSplit()
    return tok


def _present(texts: pd.Series) -> list[int]:
    return np.flatnonzero(texts.notna()).tolist()


def _piece_ids(tok, texts: list[str], cls: int, sep: int, seq_len: int) -> Iterator[list[int]]:
    """Ids of every text, cut to ``seq_len`` but not padded.

    No piece reaches over a space and texts share most of their words, so each distinct word is cut into pieces once."""
    split = [t.split(" ") for t in texts]
    words = list(set(chain.from_iterable(split)))
    pieces = {w: enc.ids for w, enc in zip(words, tok.encode_batch(words, add_special_tokens=False))}
    for text_words in split:
        yield [cls, *islice(chain.from_iterable(map(pieces.__getitem__, text_words)), seq_len - 2), sep]


def _encode_batch(tok, texts: list[str], cls: int, sep: int, pad: int, seq_len: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and attention mask of every text, one row each."""
    ids = np.full((len(texts), seq_len), pad, dtype=np.int64)
    mask = np.zeros((len(texts), seq_len), dtype=np.int64)
    for row, whole in enumerate(_piece_ids(tok, texts, cls, sep, seq_len)):
        ids[row, : len(whole)] = whole
        mask[row, : len(whole)] = 1
    return ids, mask


def encode(text: Column, vocab: dict[str, int], seq_len: int = SEQ_LEN) -> Column:
    """``[CLS]`` + WordPiece ids (cut to ``seq_len - 2``) + ``[SEP]``, padded with
    ``[PAD]`` to ``seq_len``, and the attention mask.  Null text gives nulls.

    Only the ids of a text's own pieces come from Python.  Padding and mask follow from their number, and Spark adds them."""
    cls, sep, pad = vocab["[CLS]"], vocab["[SEP]"], vocab["[PAD]"]

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def _encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tok = _tokenizer(vocab)
        for texts in batches:
            out: list[object] = [None] * len(texts)
            present = _present(texts)
            for i, ids in zip(present, _piece_ids(tok, texts.iloc[present].tolist(), cls, sep, seq_len)):
                out[i] = ids
            yield pd.Series(out, dtype=object)

    ids = _encode(text)
    used = F.array_size(ids)
    unused = F.lit(seq_len) - used
    return F.struct(F.concat(ids, F.array_repeat(F.lit(pad), unused)).alias("input_ids"),
                    F.concat(F.array_repeat(F.lit(1), used), F.array_repeat(F.lit(0), unused)).alias("attention_mask"))


def _cached(loader: Loader) -> Predict:
    """The loader's predict function, built once per Python worker.  Loaders are
    unpickled afresh for every task, so they are cached under ``cache_key``."""
    key = getattr(loader, "cache_key", None) or loader
    fn = _WORKER_CACHE.get(key)
    if fn is None:
        fn = loader()
        _WORKER_CACHE[key] = fn
    return fn


def logits_column(text: Column, vocab: dict[str, int], loader: Loader, seq_len: int = SEQ_LEN) -> Column:
    """Model logits per text, encoded as by :func:`encode` and computed batch by batch on executors.

    Encoding and inference share one pass through Python, so the padded ids never travel between Spark and its workers."""
    cls, sep, pad = vocab["[CLS]"], vocab["[SEP]"], vocab["[PAD]"]

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def _infer(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tok, predict = _tokenizer(vocab), _cached(loader)
        for texts in batches:
            out: list[object] = [None] * len(texts)
            present = _present(texts)
            if present:
                ids, mask = _encode_batch(tok, texts.iloc[present].tolist(), cls, sep, pad, seq_len)
                for i, row in zip(present, np.asarray(predict(ids, mask), dtype=np.float64)):
                    out[i] = row
            yield pd.Series(out, dtype=object)

    return _infer(text)


def model_scorer(vocab: dict[str, int], loader: Loader, seq_len: int = SEQ_LEN):
    """A scorer for :func:`postlens.operators.enrich.enrich`: encodes ``tweet`` and
    adds model ``logits``.  Softmax and labels stay native."""
    def score(df: DataFrame) -> DataFrame:
        return df.withColumn("logits", logits_column(F.col("tweet"), vocab, loader, seq_len))
    return score


class BagOfPiecesModel:
    """A linear two-class model over sub-word counts: logits ``[0, w . counts + b]``.
    Small enough to ship in a closure; stands in for an exported network."""

    def __init__(self, weights: np.ndarray, bias: float, pad_id: int, cls_id: int, sep_id: int):
        self.weights = np.asarray(weights, dtype=np.float64)
        self.bias = float(bias)
        self.special = {pad_id, cls_id, sep_id}
        self.cache_key = ("bag-of-pieces", hashlib.sha256(self.weights.tobytes()).hexdigest(), self.bias)

    def __call__(self) -> Predict:
        w, b, special = self.weights, self.bias, self.special

        def predict(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
            keep = (mask == 1) & ~np.isin(ids, list(special)) & (ids < len(w))
            score = np.where(keep, w[np.clip(ids, 0, len(w) - 1)], 0.0).sum(axis=1) + b
            return np.stack([np.zeros_like(score), score], axis=1)

        return predict


def onnx_loader(model_path: str, ids_name: str = "input_ids", mask_name: str = "attention_mask") -> Loader:
    """Loader for an ONNX sequence classifier readable by every executor."""
    def load() -> Predict:
        import onnxruntime as ort

        sess = ort.InferenceSession(model_path, providers=["CPUExecutionProvider"])

        def predict(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
            return sess.run(None, {ids_name: ids, mask_name: mask})[0]

        return predict
    load.cache_key = ("onnx", model_path)
    return load
