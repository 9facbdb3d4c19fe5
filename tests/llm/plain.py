"""Pure-Python reference implementations of the operators, intended for small inputs."""

import re
from collections import Counter
from itertools import batched, combinations, groupby, pairwise

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def lower(text):
    return (text or "").translate(_ASCII_LOWER)


def find_true_spans(flags):
    """Return the half-open (start, end) span of each run of true flags."""
    spans, offset = [], 0
    for flag, group in groupby(flags):
        start, offset = offset, offset + len(list(group))
        if flag:
            spans.append((start, offset))
    return spans


def contamination(texts, benchmark_items, ngram_size=10):
    """Yield each text's word count, contaminated word count and matching benchmark item IDs."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ngram_index = {}
    for item_id, text in benchmark_items:
        words = tokenize(text)
        size = min(ngram_size, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            item_key = "" if item_id is None else str(item_id)
            ngram_index.setdefault(tuple(words[start : start + size]), set()).add(
                item_key
            )
    sizes = set(map(len, ngram_index))
    for text in texts:
        words = tokenize(text)
        contaminated = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    contaminated.update(range(start, start + size))
                    matched_ids |= item_ids
        yield len(words), len(contaminated), sorted(matched_ids)


def substring_dedup(texts, width=100):
    """Deduplicate substrings in document order; yield each text's removed spans and remaining bytes."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed[start : start + width] = [True] * width
            seen.add(data[start : start + width])
        yield find_true_spans(removed), bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )


def line_dedup(texts, window_size=3):
    """Deduplicate lines in document order; yield each text's removed line count and remaining text."""
    seen = set()
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            line_no for line_no, line in enumerate(lines) if line.strip(" \t\r")
        ]
        for start in range(len(non_blank)):
            window, weight = (), 0
            for line_no in non_blank[start : start + window_size]:
                window += (lines[line_no].strip(" \t\r"),)
                weight += window[-1].count(" ") // 25 + 1
                if weight >= window_size and window in seen:
                    removed.update(non_blank[start : start + len(window)])
                seen.add(window)
        for prev_line_no, next_line_no in pairwise(non_blank):
            if prev_line_no in removed and next_line_no in removed:
                removed.update(range(prev_line_no, next_line_no))
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield len(removed), deduped_text if removed else text


def near_duplicates(rows, shingle_size, threshold_pct):
    """Cluster documents into connected components by the Jaccard similarity of their shingles.

    Returns (doc ID, shingle count, component ID, is representative) for each distinct ID.
    """
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(_NON_WHITESPACE_PATTERN, lower(text))
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        min_size, max_size = sorted((len(left), len(right)))
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and components[a] is not components[b]
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                components |= dict.fromkeys(
                    merged := components[a] | components[b], merged
                )
    return [
        (i, len(shingles[i]), min(components[i]), i == min(components[i]))
        for i in shingles
    ]


def best_fit_offsets(lengths, capacity=2048, max_open_bins=64, lookahead=256):
    """Return each chunk's offset in its packed sequence and the number of bins closed underfilled."""
    offsets, open_bins, num_closed = [None] * len(lengths), [], 0
    for batch in batched(enumerate(lengths), lookahead):
        for index, size in sorted(batch, key=lambda chunk: -chunk[1]):
            free_space = min(
                (space for space in open_bins if space >= size), default=capacity
            )
            if free_space < capacity:
                open_bins.remove(free_space)
            elif len(open_bins) == max_open_bins and size < capacity:
                open_bins.remove(min(open_bins))
                num_closed += 1
            open_bins += [free_space - size] * (free_space > size)
            offsets[index] = capacity - free_space
    return offsets, num_closed


def quality_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    text = text or ""
    words = re.findall(_NON_WHITESPACE_PATTERN, text)
    lines = [
        line for line in text.split("\n") if re.search(_NON_WHITESPACE_PATTERN, line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def pattern_secrets(text, whole_matches=False):
    """Return (kind, start, end) for each secret detected by a regex, sorted by start offset."""
    text = text or ""
    assignments = [
        m for m in re.finditer(_SECRET_ASSIGNMENT_PATTERN, lower(text)) if len(m[2]) > 7
    ]
    findings = [("assign", *m.span(0 if whole_matches else 2)) for m in assignments]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) > 15
    ]
    findings += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 31
    ]
    return sorted(findings, key=lambda finding: finding[1])
