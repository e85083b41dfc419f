"""Encode texts into the pieces of a SentencePiece vocabulary and decode them again, through a relational lattice.

A text is cut into words at its blanks. For the different words of a batch, every
substring that may be a piece becomes a row; the rows are joined to the piece
table by their fingerprints; what matches are the edges of each word's lattice.
A fold over the character positions then keeps the best-scoring way to reach each
position, for all words at once. Characters in no piece fall back to byte pieces,
so decoding always gives back the exact text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paddock.llm.tables import map_texts
from paddock.llm.words import U, Words, mix, text_bytes, word_hashes

BLANK = "▁"
_SPACE, _LINE = 0x2581, 0x0A
#: Stands for a blank sign that the text itself holds; half a surrogate pair never occurs in UTF-8.
_LITERAL = 0xDFFF


class Pieces(NamedTuple):
    """The piece table: fingerprints of all beginnings of pieces in a hash table, with the piece (or -1) and its score."""

    slot: np.ndarray
    key: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    longest: int
    byte_piece: np.ndarray
    byte_score: float
    texts: list[bytes]


_STEP = U(0x9FB21C651E98DF25)
_SLOTS = 22


def _extend(prefix: np.ndarray, letter: np.ndarray) -> np.ndarray:
    return mix((prefix ^ letter.astype(U)) * _STEP + U(1))


def _log_shares(scores: np.ndarray) -> np.ndarray:
    """Scores that may be added up: a merge vocabulary has ranks (whole numbers), turned here into logarithms of Zipf shares."""
    if (scores != np.round(scores)).any():
        return scores
    return -np.log(10 + np.maximum(-scores, 0)) - np.log(np.log(len(scores)))


def load_pieces(model_file: str) -> Pieces:
    """Read the vocabulary of a SentencePiece model that has byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    if not any(model.is_byte(i) for i in range(size)):
        raise ValueError("the vocabulary has no byte pieces, so not every text can be encoded")
    texts, byte_piece, beginnings, scores = [], np.zeros(256, np.int32), {}, np.zeros(size)
    for i in range(size):
        piece, scores[i] = model.id_to_piece(i), model.get_score(i)
        if model.is_byte(i):
            value = int(piece[3:5], 16)
            byte_piece[value] = i
            texts.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i):
            texts.append(b"")
        else:
            texts.append(piece.replace(BLANK, " ").encode())
            for n in range(1, len(piece)):
                beginnings.setdefault(piece[:n], -1)
            beginnings[piece] = i
    scores = _log_shares(scores)
    letters = np.zeros((len(beginnings), longest := max(map(len, beginnings))), np.uint32)
    for row, text in enumerate(beginnings):
        letters[row, : len(text)] = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    key = np.zeros(len(beginnings), U)
    for n in range(longest):
        more = letters[:, n] > 0
        key[more] = _extend(key[more], letters[more, n])
    order = np.argsort(key)
    key, piece = key[order], np.array(list(beginnings.values()), np.int32)[order]
    slot = np.searchsorted(key, np.arange(1 << _SLOTS, dtype=U) << U(64 - _SLOTS)).astype(np.int32)
    return Pieces(slot, np.append(key, U(0)), np.append(piece, np.int32(-1)), scores, longest, byte_piece, float(scores.min()) - 10, texts)


def _match(p: Pieces, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join fingerprints to the table of beginnings: whether each is one, and its row."""
    at = p.slot[(key >> U(64 - _SLOTS)).astype(np.int64)]
    while (before := (p.key[at] < key) & (at < len(p.key) - 1)).any():
        at = at + before
    return p.key[at] == key, at


def _encode_words(p: Pieces, letters: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best pieces of each word, in a row, and where each word's begin; word i has ``letters[first[i]:first[i + 1]]``."""
    n, size = len(letters), np.diff(first)
    word = np.repeat(np.arange(len(size)), size)
    left = first[1:][word] - np.arange(n)
    start, key, edges = np.arange(n), np.zeros(n, U), []
    for length in range(1, p.longest + 1):
        inside = left[start] >= length
        start, key = start[inside], key[inside]
        key = _extend(key, letters[start + length - 1])
        known, row = _match(p, key)
        start, key, piece = start[known], key[known], p.piece[row[known]]
        edges.append((start[piece >= 0], np.full(np.count_nonzero(piece >= 0), length, np.int32), piece[piece >= 0]))
    start, length, piece = (np.concatenate(part) for part in zip(*edges, strict=True))
    end = start + length - first[word[start]]
    order = np.argsort(end * p.longest + length, kind="stable")
    node, length, piece, end = (start + length + word[start])[order], length[order], piece[order], end[order]
    runs = np.flatnonzero(np.diff(length, prepend=-1) | np.diff(end, prepend=-1))

    width = 1 + (letters > 0x7F).astype(np.int32) + (letters > 0x7FF) + (letters > 0xFFFF)
    best, step, taken = np.zeros(n + len(size)), np.ones(n + len(size), np.int32), np.full(n + len(size), -1, np.int32)
    origin = first[:-1] + np.arange(len(size))
    by_size = np.argsort(-size, kind="stable")
    alive = len(size) - np.cumsum(np.bincount(size, minlength=1))
    run = 0
    for at in range(1, int(size.max(initial=0)) + 1):
        words = by_size[: alive[at - 1]]
        best[origin[words] + at] = best[origin[words] + at - 1] + p.byte_score * width[first[words] + at - 1]
        while run < len(runs) and end[runs[run]] == at:
            part = slice(runs[run], runs[run + 1] if run + 1 < len(runs) else None)
            to = node[part]
            score = best[to - length[runs[run]]] + p.score[piece[part]]
            better = score > best[to]
            best[to[better]], step[to[better]], taken[to[better]] = score[better], length[runs[run]], piece[part][better]
            run += 1

    chosen, at = np.full(n, -2, np.int32), size.copy()
    rest = np.flatnonzero(at > 0)
    while len(rest):
        here = origin[rest] + at[rest]
        at[rest] -= step[here]
        chosen[first[rest] + at[rest]] = taken[here]
        rest = rest[at[rest] > 0]
    begin = np.flatnonzero(chosen > -2)
    taken = chosen
    count = np.where(taken[begin] >= 0, 1, width[begin])
    out = np.repeat(taken[begin], count)
    if (out < 0).any():
        unknown = letters[begin[taken[begin] < 0]].astype(np.uint32).tobytes().decode("utf-32-le", "surrogatepass")
        out[out < 0] = p.byte_piece[np.frombuffer(unknown.replace(chr(_LITERAL), BLANK).encode(), np.uint8)]
    pieces_before = np.concatenate([[0], np.cumsum(count)])
    return out, pieces_before[np.searchsorted(begin, first)]


def _gather(flat: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs ``flat[begin[i]:begin[i] + size[i]]``, one after the other."""
    return flat[np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())]


def encode(p: Pieces, texts: pa.Array) -> pa.ListArray:
    """The piece numbers of each text; none for a null or empty text. As usual for such models, a blank is put before a text."""
    data, at = text_bytes(texts)
    begins = np.flatnonzero(data & 0xC0 != 0x80)
    letters = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).copy()
    letters[letters == _SPACE] = _LITERAL
    letters[letters == 0x20] = _SPACE
    text_first = np.searchsorted(begins, at)
    filled = np.flatnonzero(np.diff(text_first) > 0)
    letters = np.insert(letters, text_first[filled], _SPACE)
    text_first = text_first + np.concatenate([[0], np.cumsum(np.diff(text_first) > 0)])

    cut = (letters == _SPACE) | (letters == _LINE)
    cut[1:] &= (letters[1:] != letters[:-1]) | (letters[1:] == _LINE)
    cut[1:] |= letters[:-1] == _LINE
    cut[text_first[:-1][np.diff(text_first) > 0]] = True
    first = np.append(np.flatnonzero(cut), len(letters))
    hashed = word_hashes(Words(letters.view(np.uint8), None, 4 * first[:-1], 4 * first[1:], None))
    _, sample, word = np.unique(hashed, return_index=True, return_inverse=True)
    size = np.diff(first)[sample]
    flat, begin = _encode_words(p, _gather(letters, first[:-1][sample], size), np.concatenate([[0], np.cumsum(size)]))
    count = np.diff(begin)[word]
    ends = np.concatenate([[0], np.cumsum(count)])[np.searchsorted(first[:-1], text_first)]
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(_gather(flat, begin[:-1][word], count)))


def decode(p: Pieces, encoded: pa.ListArray) -> pa.Array:
    """The text of each list of piece numbers, without the blank that encoding put before it."""
    held = np.frombuffer(b"".join(p.texts), np.uint8)
    size = np.array([len(t) for t in p.texts])
    begin = np.cumsum(size) - size
    ids, at = encoded.values.to_numpy(), encoded.offsets.to_numpy()
    data = _gather(held, begin[ids], size[ids])
    ends = np.concatenate([[0], np.cumsum(size[ids])])[at]
    lead = ends[:-1][np.diff(ends) > 0]
    ends = ends - np.concatenate([[0], np.cumsum(np.diff(ends) > 0)])
    return pa.LargeStringArray.from_buffers(len(encoded), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.delete(data, lead)))


def encode_documents(docs: DataFrame, model_file: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The struct ``row`` of each document, its ``pieces``, ``n_pieces`` and ``exact``: whether decoding gives the text back.

    The driver reads the model file and ships the vocabulary with the tasks. A null
    text has no pieces and counts as an empty one.
    """
    p = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))

    def work(texts: pa.Array) -> list[pa.Array]:
        found = encode(p.value, texts)
        data, at = text_bytes(texts)
        back, back_at = text_bytes(decode(p.value, found))
        if len(back) == len(data) and (back == data).all() and (back_at == at).all():
            exact = np.ones(len(texts), bool)
        else:
            exact = np.array([data[i:j].tobytes() == back[k:m].tobytes() for i, j, k, m in zip(at[:-1], at[1:], back_at[:-1], back_at[1:], strict=True)])
        return [found, pa.array(np.diff(found.offsets.to_numpy()).astype(np.int64)), pa.array(exact)]

    return map_texts(docs, work, "pieces array<int>, n_pieces long, exact boolean", text_col, keep)
