"""Brute-force reference implementations of the text operators."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def statistics(text):
    doc_words = words(text)
    trigrams = windows(doc_words, 3)
    trigram_counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if words(line)]
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return {
        "n_words": len(doc_words),
        "word_chars": sum(map(len, doc_words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
    }


def kept_words(texts, width):
    """Map each id to the words left after removing n-grams seen in documents with smaller ids."""
    seen_ngrams, words_by_id = set(), {}
    for doc_id in sorted(texts):
        doc_words = words(texts[doc_id])
        ngrams = [" ".join(window) for window in windows(doc_words, width)]
        duplicate_mask = [False] * len(doc_words)
        for start, ngram in enumerate(ngrams):
            if ngram in seen_ngrams:
                duplicate_mask[start : start + width] = [True] * width
        words_by_id[doc_id] = [
            word
            for word, is_duplicate in zip(doc_words, duplicate_mask)
            if not is_duplicate
        ]
        seen_ngrams.update(ngrams)
    return words_by_id


def shingles(text, width=5):
    doc_words = words((text or "").translate(LOWER))
    return Counter(windows(doc_words, width) or [tuple(doc_words)])


def weighted_jaccard(left, right):
    intersection = (left & right).total()
    return Fraction(intersection, left.total() + right.total() - intersection)


def near_duplicate_clusters(texts, threshold=Fraction(4, 5)):
    """Map each id to the smallest id in its connected component of the similarity graph."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    posting_lists = set(map(tuple, inverted_index.values()))
    for left, right in {
        pair for doc_ids in posting_lists for pair in combinations(doc_ids, 2)
    }:
        low, high = sorted((find_root(left), find_root(right)))
        if (
            low != high
            and weighted_jaccard(shingle_sets[left], shingle_sets[right]) >= threshold
        ):
            parent[high] = low
    return {doc_id: find_root(doc_id) for doc_id in texts}


def source_targets(sizes, weights, budget, max_repeats):
    """Compute target word counts per source, redistributing excess until none exceeds its cap."""
    capped_targets = {}
    while True:
        uncapped = [source for source in sizes if source not in capped_targets]
        remaining_budget = Fraction(budget) * sum(sizes.values()) - sum(
            capped_targets.values()
        )
        total_weight = sum(weights[source] for source in uncapped) or 1
        shares = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped
        }
        over_cap = [
            source
            for source in uncapped
            if shares[source] > max_repeats * sizes[source]
        ]
        if not over_cap:
            return capped_targets | shares
        capped_targets |= {source: max_repeats * sizes[source] for source in over_cap}


def url_verdict(url, rules):
    """Return (host, path, rule, verdict) by checking the URL against every rule."""
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].translate(LOWER), url_match[2]) if url_match else ("", "")
    )
    matching_rules = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for verdict, domain, prefix in rules
        if (host == domain or host.endswith("." + domain)) and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *(max(matching_rules)[3:] if matching_rules else (None, "allow")),
    )


def best_two_fit(lengths, capacity):
    """Pack one piece at a time and return each bin as a sorted list of lengths."""
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        free_space = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining[::-1], 2)
            if current_bin[-1] < sum(pair) <= free_space
        ]
        if pairs and len(current_bin) > 1:
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            for length in max(pairs, key=sum):
                current_bin.append(length)
                remaining.remove(length)
        bins.append(sorted(current_bin))
    return bins
