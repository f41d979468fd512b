"""Small test corpora. All text is synthetic."""

import os
import random
import re
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import sample_dir

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    """count size first row removed remaining kept words lines votes role start end
    length ids digest component parts matches _salt _rank a.b""".split()
)

_SYLLABLES = "ka lo mi nu re sa ti vo be da fé gü ña or es an".split()
_SHORT_WORDS = "the of and to in is it on as at by or an".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "Word ",
    "ÉCOLE école  two\twords\r\nand\u00a0no\u2003break\u0085here\x1cor\x00nul",
    "it's we've I'LL don’t 3.14 1,000 e-mail a_b ?!... <|endoftext|> x<|endoftext|>  <|endoftext|>",
    "日本語のテキスト。 😀 emoji👩\u200d👩\u200d👧 \U00011f04\U0001e4d0",
    "ǅ ß İ\n\n\n  indented\u00a0  tail  \u3000 ",
    "a" * 700,
    "ab " * 300,
    "line one\nline one\n \n \nline one \nline one\n",
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random sentences and lines of synthetic words."""
    parts, is_sentence_start = [], True
    for _ in range(n_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_SHORT_WORDS) if rng.random() < 0.3 else synthetic_word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [84, 5, 9, 2])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip(" ,.\n") + "."


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_edge_case_rows(texts: list[str], long_text_words: int = 30_000) -> Rows:
    """Assign ids from 0, then append edge-case texts, a long text, duplicate ids and a null id."""
    rng = random.Random(0)
    dup_text = generate_text(rng, 60)
    long_text = generate_text(rng, long_text_words)
    edge_cases = [(-1 - index, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    duplicates = [
        (2**62, dup_text),
        (2**62, dup_text),
        (2**40, "a lesser text"),
        (2**40, "the greater"),
    ]
    return [
        *enumerate(texts),
        *edge_cases,
        (2**33, long_text),
        *duplicates,
        (2**40, None),
        (None, generate_text(rng, 40)),
    ]


def deduplicate_by_id(rows: Rows) -> dict[int, str]:
    """Return the maximum text per non-null id, sorted by id, as seen by id-keyed operators."""
    sorted_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    return dict(sorted_rows)


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with internal names."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_cols = {name: F.lit(name) for name in COLLIDING_COLUMN_NAMES} | {
        "lang": F.lit(None).cast("string")
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_cols)


def load_sample_rows(scale: str) -> Rows:
    table = pq.read_table(f"{sample_dir(scale)}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def tokenizer_file_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file_path())


def reference_token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def reference_connected_components(node_ids, edges) -> dict[int, int]:
    """Map each node to the smallest id in its connected component using label propagation."""
    roots = {node: node for node in node_ids}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if roots[src] != roots[dst]:
                roots[src] = roots[dst] = min(roots[src], roots[dst])
                changed = True
    return roots
