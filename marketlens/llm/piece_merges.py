"""SentencePiece encoding of many texts at once, by rounds of merges over flat symbol arrays.

All words of a batch lie in one array of symbols, at first one for each character.  A round
finds each word's best pair of neighbours, merges its occurrences from the left in all words
at once and closes the gaps.  Words without a pair drop out; the rounds end when none is left.

Two characters that no piece holds side by side never meet in a merge, so texts are cut there:
before each word, and within scripts whose characters are pieces of their own.  A long word is
worked on in blocks.  A block waits while a neighbour has a better pair, since a merge only
reaches as far as the longest piece.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from marketlens.llm.word_arrays import mix

SPACE = "▁"
_NONE = np.iinfo(np.int32).max


class PieceTables(NamedTuple):
    """Lookup tables compiled from a byte pair encoding model."""

    #: Piece of each character, -1 where the model spells it in bytes.
    character_piece: np.ndarray
    #: Small number of each character that occurs in longer pieces, else 0.
    inner: np.ndarray
    #: Whether some piece holds two such characters side by side.
    adjacent: np.ndarray
    #: Pairs of pieces that merge, as sorted keys, and the rank of the merged piece.
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    piece_of_rank: np.ndarray
    #: Ranks whose piece can go on at once to merge into a better one.
    may_go_on: np.ndarray
    #: How a run of spaces splits, by its length: the piece that starts at each place, or -1.
    space_runs: np.ndarray
    byte_pieces: np.ndarray
    end: int
    labels: list[bytes]
    longest: int


def compile_tables(model: bytes) -> PieceTables:
    """Tables of a serialised model; raises ``ValueError`` for models that work differently."""
    from sentencepiece import sentencepiece_model_pb2 as formats

    proto = formats.ModelProto()
    proto.ParseFromString(model)
    kinds, rules = formats.ModelProto.SentencePiece, proto.normalizer_spec
    if (proto.trainer_spec.model_type != formats.TrainerSpec.BPE or not proto.trainer_spec.byte_fallback
            or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
            or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces)):
        raise ValueError("not a byte pair encoding model with byte fallback and unchanged texts")
    numbers = {p.piece: k for k, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
    scores = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
    lowest = min(scores.values())
    runs = {len(p): k for p, k in numbers.items() if scores[p] == lowest and not p.strip(SPACE)}
    merged = [p for p in numbers if len(p) > 1 and (p.strip(SPACE) or scores[p] > lowest)]
    characters = sorted({c for p in merged for c in p})
    if not set(characters) <= set(numbers):
        raise ValueError("a character of a longer piece is no piece itself")

    character_piece = np.full(0x110000, -1, np.int32)
    for piece, number in numbers.items():
        if len(piece) == 1:
            character_piece[ord(piece)] = number
    inner = np.zeros(0x110000, np.int16)
    inner[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
    adjacent = np.zeros((len(characters) + 1,) * 2, bool)
    for piece in merged:
        places = inner[[ord(c) for c in piece]]
        adjacent[places[:-1], places[1:]] = True

    levels = {score: rank for rank, score in enumerate(sorted({scores[p] for p in merged}, reverse=True))}
    if len(levels) < len(merged):
        raise ValueError("pieces share a score")
    rank = {p: levels[scores[p]] for p in merged}
    pairs, may_go_on = {}, np.zeros(len(merged), bool)
    for piece in merged:
        for cut in range(1, len(piece)):
            parts = piece[:cut], piece[cut:]
            if parts[0] in numbers and parts[1] in numbers:
                pairs[numbers[parts[0]] << 32 | numbers[parts[1]]] = rank[piece]
                for part in parts:
                    if rank.get(part, -1) > rank[piece]:
                        may_go_on[rank[part]] = True
    keys = np.array(sorted(pairs), np.int64)
    labels = [b"" if p.type == kinds.CONTROL else bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE
              else p.piece.replace(SPACE, " ").encode() for p in proto.pieces]
    bytes_at = {p.piece: k for k, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
    return PieceTables(
        character_piece, inner, adjacent, keys, np.array([pairs[k] for k in keys.tolist()], np.int32),
        np.array([numbers[p] for p in sorted(merged, key=rank.get)], np.int32), may_go_on,
        _space_runs({1: numbers[SPACE]} | runs),
        np.array([bytes_at[f"<0x{b:02X}>"] for b in range(256)], np.int32),
        next(k for k, p in enumerate(proto.pieces) if p.piece == "</s>"), labels, max(map(len, merged)))


def _space_runs(runs: dict[int, int]) -> np.ndarray:
    """Splits of space runs up to the longest piece; those pieces share the lowest score, so the leftmost pair merges."""
    def split(n: int) -> list[int]:
        parts, at = [1] * n, 0
        while at < len(parts) - 1:
            if parts[at] + parts[at + 1] in runs:
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                at = 0
            else:
                at += 1
        return parts

    longest = max(runs)
    if any(split(n) != [longest, *split(n - longest)] for n in range(longest, 2 * longest)):
        raise ValueError("runs of spaces do not start with the longest piece")
    table = np.full((longest + 1, longest), -1, np.int32)
    for n in range(1, longest + 1):
        place = 0
        for part in split(n):
            table[n, place] = runs[part]
            place += part
    return table


def encode_pieces(texts: list[str], tables: PieceTables) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all texts, each with the end piece last, and where each text's pieces start."""
    codes = np.frombuffer("".join(f" {t}" if t else "" for t in texts).encode("utf-32-le"), np.uint32).copy()
    codes[codes == ord(" ")] = ord(SPACE)
    lengths = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
    text_first = np.concatenate([[0], np.cumsum(lengths)])
    inner = tables.inner[codes]
    opens = np.ones(len(codes), bool)
    opens[1:] = ~tables.adjacent[inner[:-1], inner[1:]]
    opens[text_first[:-1][lengths > 0]] = True
    first = np.flatnonzero(opens)
    pieces, counts = _encode_words(tables.character_piece[codes], codes, first, tables)

    # Each text's words, then its end piece.
    text_words = np.searchsorted(first, text_first)
    totals = np.concatenate([[0], np.cumsum(counts)])[text_words]
    pieces, totals = _merge_space_runs(pieces, totals, tables.space_runs)
    ends = totals[1:]
    return np.insert(pieces, ends, tables.end), totals + np.arange(len(totals))


def _encode_words(symbols: np.ndarray, codes: np.ndarray, first: np.ndarray,
                  tables: PieceTables) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of consecutive words and their number for each word; equal words are worked out once."""
    lengths = np.diff(np.append(first, len(codes)))
    kept, word_of = _distinct_words(codes, first, lengths)
    chosen = _ranges(first[kept], lengths[kept])
    pieces, counts = merge_words(symbols[chosen], lengths[kept], tables)
    spelled = np.flatnonzero((counts == 1) & (symbols[first[kept]] < 0))
    if len(spelled):
        starts = np.cumsum(counts) - counts
        parts = np.split(pieces, np.append(starts[spelled], starts[spelled] + 1).reshape(2, -1).T.ravel())
        for k, word in enumerate(spelled):
            parts[2 * k + 1] = tables.byte_pieces[list(chr(codes[first[kept[word]]]).encode())]
            counts[word] = len(parts[2 * k + 1])
        pieces = np.concatenate(parts)
    starts = np.cumsum(counts) - counts
    return pieces[_ranges(starts[word_of], counts[word_of])], counts[word_of]


def _ranges(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of consecutive ranges."""
    shift = first - (np.cumsum(lengths) - lengths)
    return np.arange(int(lengths.sum())) + np.repeat(shift, lengths)


def _distinct_words(codes: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One word of each kind, and for each word the number of its kind."""
    if not len(first):
        return first, first
    place = np.arange(len(codes)) - np.repeat(first, lengths)
    values = mix(codes.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32)))
    _, kept, word_of = np.unique(np.add.reduceat(values, first), return_index=True, return_inverse=True)
    model = kept[word_of]
    if (lengths[model] == lengths).all() and (codes[_ranges(first[model], lengths)] == codes).all():
        return kept, word_of
    return np.arange(len(first)), np.arange(len(first))  # two words share a hash


def merge_words(symbols: np.ndarray, lengths: np.ndarray, tables: PieceTables) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of consecutive words until no pair remains; returns pieces and their number a word."""
    words, lengths = np.arange(len(lengths)), lengths.copy()
    counts = lengths.copy()
    last = np.zeros(len(symbols), bool)
    last[np.cumsum(lengths) - 1] = True
    ranks = _ranks_at(np.arange(len(symbols)), symbols, last, tables)
    done_words, done_symbols = [], []
    while len(words):
        first = np.cumsum(lengths) - lengths
        going = np.minimum.reduceat(ranks, first) != _NONE
        if not going.all():
            inside = np.repeat(going, lengths)
            done_words.append(np.repeat(words[~going], lengths[~going]))
            done_symbols.append(symbols[~inside])
            counts[words[~going]] = lengths[~going]
            symbols, ranks, last = symbols[inside], ranks[inside], last[inside]
            words, lengths = words[going], lengths[going]
            continue
        at = _next_merges(symbols, last, ranks, first, lengths, tables)
        symbols[at] = tables.piece_of_rank[ranks[at]]
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        lengths = lengths - np.bincount(np.searchsorted(first, at, side="right") - 1, minlength=len(lengths))
        symbols, ranks, last = symbols[keep], ranks[keep], last[keep]
        at = at - np.arange(len(at))
        ranks[at] = _ranks_at(at, symbols, last, tables)
        before = at[at > 0] - 1
        ranks[before] = _ranks_at(before, symbols, last, tables)
    order = np.argsort(np.concatenate([np.empty(0, np.int64), *done_words]), kind="stable")
    return np.concatenate([np.empty(0, np.int32), *done_symbols])[order], counts


def _pair_ranks(left: np.ndarray, right: np.ndarray, tables: PieceTables) -> np.ndarray:
    """Ranks of the pieces that pairs merge into."""
    keys = left.astype(np.int64) << 32 | right
    found = np.minimum(np.searchsorted(tables.pair_keys, keys), len(tables.pair_keys) - 1)
    return np.where(tables.pair_keys[found] == keys, tables.pair_ranks[found], _NONE)


def _ranks_at(at: np.ndarray, symbols: np.ndarray, last: np.ndarray, tables: PieceTables) -> np.ndarray:
    """Rank of the piece that each of the given symbols makes with the next one of its word."""
    following = symbols[np.minimum(at + 1, len(symbols) - 1)]
    return np.where(last[at], _NONE, _pair_ranks(symbols[at], following, tables))


def _next_merges(symbols: np.ndarray, last: np.ndarray, ranks: np.ndarray, first: np.ndarray, lengths: np.ndarray,
                 tables: PieceTables) -> np.ndarray:
    """Left places of the pairs that merge in this round."""
    size = 2 * tables.longest
    n_blocks = -(-lengths // size)
    word = np.repeat(np.arange(len(lengths)), n_blocks)
    place = np.arange(len(word)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
    starts = first[word] + place * size
    best = np.minimum.reduceat(ranks, starts)
    ready = best != _NONE
    tied = np.zeros(len(word), bool)  # with the block before
    if len(word) > len(lengths):
        same = word[1:] == word[:-1]
        tied[1:] = same & (best[1:] == best[:-1])
        ready[1:] &= ~same | (best[1:] <= best[:-1])
        ready[:-1] &= ~same | (best[:-1] <= best[1:])
    block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(ranks))))
    at = np.flatnonzero((ranks == best[block]) & ready[block])
    # Of overlapping pairs every other one merges, from the left; they wait if the leftmost does.
    opens = np.ones(len(at), bool)
    opens[1:] = (at[1:] != at[:-1] + 1) | (ranks[at[1:]] != ranks[at[:-1]])
    leftmost = at[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
    waits = (leftmost > 0) & (ranks[leftmost - 1] == ranks[leftmost])
    at = at[((at - leftmost) % 2 == 0) & ~waits]
    # A piece that goes on at once to a better one does so before the next pair of its block merges.
    goes_on = _goes_on(at, symbols, last, ranks, tables)
    if not goes_on.any() and not tied.any():
        return at
    within = block[at]
    busy = np.bincount(within[goes_on], minlength=len(starts)) > 0
    earlier = np.cumsum(goes_on) - goes_on
    opening = np.searchsorted(within, within)
    held = np.zeros(len(starts), bool)
    held[1:] = tied[1:] & tables.may_go_on[np.minimum(best[1:], len(tables.may_go_on) - 1)] & (busy | ~ready)[:-1]
    return at[(earlier == earlier[opening]) & ~held[within]]


def _goes_on(at: np.ndarray, symbols: np.ndarray, last: np.ndarray, ranks: np.ndarray,
             tables: PieceTables) -> np.ndarray:
    """Whether the piece merged at each place makes a better pair with a neighbour."""
    found = tables.may_go_on[ranks[at]]
    some = np.flatnonzero(found)
    here, rank = at[some], ranks[at[some]]
    merged = tables.piece_of_rank[rank]
    after_merge = np.zeros(len(at), bool)
    after_merge[1:] = at[1:] == at[:-1] + 2
    left = np.where(after_merge[some], merged, symbols[here - 1])
    left_rank = np.where((here > 0) & ~last[here - 1], _pair_ranks(left, merged, tables), _NONE)
    right = symbols[np.minimum(here + 2, len(symbols) - 1)]
    right_rank = np.where(last[here + 1], _NONE, _pair_ranks(merged, right, tables))
    found[some] = np.minimum(left_rank, right_rank) < rank
    return found


def _merge_space_runs(pieces: np.ndarray, text_first: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join neighbouring single spaces of each text, which no other piece has taken."""
    space = pieces == runs[1, 0]
    inside = space.copy()
    inside[1:] &= space[:-1]
    inside[:1] = False
    inside[text_first[text_first < len(pieces)]] = False
    start = np.flatnonzero(space & ~inside)
    if not len(start):
        return pieces, text_first
    at = np.flatnonzero(space)
    run = np.cumsum(~inside[at]) - 1
    place, length = at - start[run], np.bincount(run)[run]
    longest = runs.shape[1]
    pieces = pieces.copy()
    pieces[at] = runs[np.where(place < length // longest * longest, longest, length % longest), place % longest]
    kept = np.flatnonzero(pieces >= 0)
    return pieces[kept], np.searchsorted(kept, text_first)


def decode_pieces(pieces: np.ndarray, tables: PieceTables) -> str:
    """The text that the pieces spell, without the space put before it."""
    text = b"".join(map(tables.labels.__getitem__, pieces.tolist())).decode("utf-8", "replace")
    return text.removeprefix(" ")
