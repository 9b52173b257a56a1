"""Brute-force reference implementations of the corpus operators in plain Python."""

import hashlib
import itertools
import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

from tokenizers import Tokenizer

from shutterwatch.llm.tokenizing import resolve_tokenizer_path


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ids_crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def is_held_out(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == 0


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def shingles(text, width):
    tokens = words(lowercase_ascii(text))
    return frozenset(windows(tokens, min(width, len(tokens))) if tokens else ())


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def find_jaccard_pairs(texts, width, threshold):
    """Yield ``(smaller_id, larger_id, similarity)`` for each pair whose Jaccard similarity meets the threshold."""
    shingle_sets = sorted(
        (doc_id, shingles(text, width)) for doc_id, text in texts.items()
    )
    min_similarity = Fraction(str(threshold))
    for (left_id, left), (right_id, right) in itertools.combinations(shingle_sets, 2):
        if (
            min(len(left), len(right)) * min_similarity.denominator
            >= max(len(left), len(right), 1) * min_similarity.numerator
        ):
            overlap = len(left & right)
            if overlap >= min_similarity * (len(left) + len(right) - overlap):
                yield left_id, right_id, overlap / len(left | right)


def find_jaccard_groups(texts, width, threshold):
    """Return each document's distinct shingle count and connected component id."""
    roots = find_connected_components(
        texts, (pair[:2] for pair in find_jaccard_pairs(texts, width, threshold))
    )
    return {
        doc_id: (len(shingles(text, width)), roots[doc_id])
        for doc_id, text in texts.items()
    }


def substring_dedup(texts, width=50):
    """Return each document's words after removing n-grams that occur in a document with a lower id."""
    seen_ngrams, retained_words = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        ngrams = windows(tokens, width)
        duplicate_positions = {
            pos
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for pos in range(start, start + width)
        }
        retained_words[doc_id] = [
            word for pos, word in enumerate(tokens) if pos not in duplicate_positions
        ]
        seen_ngrams.update(ngrams)
    return retained_words


def extract_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def compute_contamination(texts, items, width=13):
    """Return each document's word count, matched word count, sorted benchmark item ids and contamination flag."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = extract_normalized_words(text)
        for ngram in windows(tokens, min(width, len(tokens))) if tokens else ():
            item_ids_by_ngram[ngram].add(item_id)
    result = {}
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        tokens = extract_normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(windows(tokens, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        result[doc_id] = (
            len(tokens),
            len(hit_positions),
            sorted(map(str, matched_ids)),
            bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
        )
    return result


def encode_texts(texts, tokenizer_name, eos_token_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return {
        key: [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_token_id]
        for key, text in texts.items()
    }


def compute_unigram_scores(texts, n_folds=10):
    """Return each document's held-out flag, token count, in-vocabulary count, training token total and smoothed log10 probability."""
    tokens_by_doc = {
        doc_id: [*words(lowercase_ascii(text)), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id in texts
        if not is_held_out(doc_id, n_folds)
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    return {
        doc_id: (
            is_held_out(doc_id, n_folds),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokens_by_doc.items()
    }


def compute_quality_counts(text):
    """Return counts of words, word characters, symbols, duplicate lines and repeated words, and whether the base rules fail."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = windows(tokens, 3)
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def classify_url(url, rules):
    """Return a URL's host, path, longest matching rule and verdict."""
    host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = lowercase_ascii(host), slash + rest
    matching_rules = [
        (len(domain + prefix), verdict, len(domain), domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
    return host, path, rule, verdict
