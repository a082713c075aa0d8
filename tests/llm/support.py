"""Synthetic text generators for the corpus tests, and slow but simple reference implementations of the operators."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "node",
    "component",
    "spans",
    "start",
    "kept",
    "row",
    "cut",
    "count",
    "label",
    "words",
    "leaks",
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(seed, length):
    """Return a list of ``length`` random words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(2, 9)))
        for _ in range(length)
    ]


def random_sentence(seed, length):
    return " ".join(random_words(seed, length))


def replace_random_words(words, num_replacements, seed):
    """Return a copy of ``words`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"edit{rng.random()}"
    return words


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` pairs or a ``{doc_id: text}`` dict."""
    rows = rows.items() if isinstance(rows, dict) else rows
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def collect_by_doc_id(df):
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard(left, right):
    return len(left & right) / len(left | right)


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def compute_similarity_components(texts, width):
    """Compute connected components by brute force, linking every pair with Jaccard similarity of at least 0.8."""
    shingle_sets = {key: shingles(text, width) for key, text in texts.items()}

    def is_similar(left, right):
        return 9 * len(left & right) >= 4 * (len(left) + len(right)) > 0

    return components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )


def compute_repeated_byte_masks(texts, length):
    """Return each text's bytes and a mask of those covered by a ``length``-byte substring repeated in the corpus."""
    encoded = {key: (text or "").encode() for key, text in texts.items()}
    counts = Counter(
        data[start : start + length]
        for data in encoded.values()
        for start in range(len(data) - length + 1)
    )
    masks = {key: bytearray(len(data)) for key, data in encoded.items()}
    for key, data in encoded.items():
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                masks[key][start : start + length] = b"\1" * length
    return {key: (encoded[key], masks[key]) for key in texts}


def roc_auc(scores_and_labels):
    """Compute ROC AUC from ``(score, label)`` pairs: the probability that a positive outscores a negative."""
    positives, negatives = (
        [score for score, label in scores_and_labels if label == target]
        for target in (1, 0)
    )
    return (
        sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
        / len(positives)
        / len(negatives)
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
