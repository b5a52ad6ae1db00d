"""Builders and helpers for small test corpora. All texts are synthetic."""

import random
import zlib

import pandas as pd
import pyarrow as pa

SYLLABLES = [
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ka",
    "le",
    "mi",
    "no",
    "pu",
    "ra",
    "se",
    "ti",
    "vo",
    "zu",
    "é",
]
# Names that collide with the operators' output or internal columns.
CONFLICTING_COLUMNS = [
    "score",
    "ids",
    "spans",
    "n_tokens",
    "kept",
    "text_key",
    "listed",
    "row",
    "_salt",
    "label",
    "a.b",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "x",
    "It's 12,345.6 o'clock!?  They'll've\tgone...\n\n  indented ",
    "<|endoftext|>",
    "one <|endoftext|>two<|endoftext|> <|endoftext| three.<|endoftext|>,",
    "no  \nbreak  　 wide\u0085   line \x1c \x00 end",
    "Übergröße ΣΊΣΥΦΟΣ İstanbul 日本語のテキスト 🙂🙃 é ½ ٣ a×b",
    "a" * 5000,
    "long text, " * 30_000,
]


def generate_text(seed, n_words):
    """Generate text from random pseudo-words, a few of which occur frequently."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 3, 3])))
        for _ in range(n_words)
    )


def documents(spark, rows, n_partitions=3):
    """Build a DataFrame from texts or (doc_id, text) pairs, with extra columns to test name collisions."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    columns = {
        name: pa.array(["extra"] * len(pairs), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    columns["doc_id"] = pa.array([doc_id for doc_id, _ in pairs], pa.int64())
    columns["text"] = pa.array([text for _, text in pairs], pa.string())
    return spark.createDataFrame(pa.table(columns)).repartition(n_partitions)


def make_edge_case_rows():
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate ID with different text, and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (5, EDGE_CASE_TEXTS[5]),
        (5, "same id, other text"),
        (None, "no id at all"),
    ]


def sort_rows(rows):
    return sorted(rows, key=repr)


def compute_component_ids(ids, edges):
    """Return the smallest non-null ID in each node's connected component. Edges are pairs of indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in members if ids[i] is not None), default=None)
        for members in components
    ]


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words with new, unique words."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def compute_held_out_accuracy(predictions_df, data_dir, label_col):
    """Return the per-class accuracy on held-out rows for labels 0 and 1."""
    pdf = predictions_df.toPandas().merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    assert (pdf.held_out == pdf.doc_id.map(is_held_out)).all()
    return [
        (pdf.predicted[pdf.held_out & (pdf[label_col] == label)] == label).mean()
        for label in (0, 1)
    ]


def write_corpus_with_flipped_labels(data_dir, output_dir):
    """Write a corpus with the same documents and all held-out labels flipped, and return its path."""
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    labels.loc[labels.doc_id.map(is_held_out), ["quality", "toxic"]] ^= 1
    labels.to_parquet(output_dir / "labels.parquet")
    (output_dir / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    return str(output_dir)
