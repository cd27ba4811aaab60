"""Pure-Python reference implementations of the operators."""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

from tokenizers import Tokenizer


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = split_words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(1, len(tokens) - width + 1))
    }


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def similarity_components(rows: Sequence[tuple], threshold: float = 0.8) -> list[tuple]:
    """Compare all (doc_id, text) rows pairwise and return each row's ID, minimum component ID and link count."""
    shingle_sets = [shingles(text) for _, text in rows]
    neighbors = [
        {j for j, right in enumerate(shingle_sets) if jaccard(left, right) >= threshold}
        for left in shingle_sets
    ]
    result = []
    for (doc_id, _), members in zip(rows, neighbors):
        n_links = len(members) - 1
        while (
            expanded := set().union(*(neighbors[member] for member in members))
        ) != members:
            members = expanded
        ids = [rows[member][0] for member in members if rows[member][0] is not None]
        result.append((doc_id, min(ids, default=None), n_links))
    return result


def quality_counts(text: str | None) -> tuple:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


_PII_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and _passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 9 <= len(digits) <= 15,
    ),
}


def find_seed_spans(text: str | None) -> list[tuple]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _PII_PATTERNS.items()
        for match in re.finditer(
            pattern, text if text and (pii_type != "email" or "@" in text) else ""
        )
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_pieces(rows: Iterable[tuple], path: str, capacity: int = 4096) -> list[tuple]:
    """Tokenize and chunk each document, returning (doc_id, chunk index, start, length, token ID checksum) per chunk."""
    tokenizer, chunks = Tokenizer.from_file(path), []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    return chunks


def count_sequences(packed_rows: Iterable, capacity: int = 4096) -> int:
    """Assert that each packed sequence is contiguous and within capacity, then return the number of sequences."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        (row.sequence_id, row.offset, row.length or 0) for row in packed_rows
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values(), default=0) <= capacity
    return len(end_offsets)
