"""Small test corpora. All texts, ids and sources are synthetic."""

import random
import re
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq

from tests.support import make_arrow_table

TEXTS_SCHEMA = "doc_id long, text string"
DOCUMENTS_SCHEMA = f"{TEXTS_SCHEMA}, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\x0b\x0c\r",
    "one",
    "ONE  two\tthree\n",
    "1234 5678 !?",
    "nul\x00inside and a wide　space \x1c\x85 here",
    "Ärger ärger İ ß ΣΑΣ 漢字かな 😀😀 é",
    "<|endoftext|> it's <|endoftext|>'ll  they've \n  x",
    "x" * 3000,
    "la " * 300,
    "tic tac " * 100,
]


def generate_words(seed, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate a pseudorandom word sequence that is likely to be unique to ``seed``."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return [
        "w" + "".join(ascii_lowercase[int(digit)] for digit in str(n)) for n in word_ids
    ]


def text_of(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def lower_ascii(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_benchmark() -> list[tuple]:
    long_item = text_of(generate_words("item", 30))
    short_item = text_of(generate_words("short item", 4))
    return [
        (10, long_item),
        (10, long_item),
        (9, long_item),
        (2, short_item),
        (None, "tic tac"),
        (3, None),
        (4, "?!"),
    ]


def make_edge_case_documents() -> list[tuple]:
    """Build edge-case documents: nulls in every column, duplicate ids and rows, overlapping text."""
    line = text_of(generate_words("line", 8))
    passage = generate_words("passage", 60)
    item = generate_words("item", 30)
    texts = [*EDGE_CASE_TEXTS, text_of(generate_words("very long", 30_000))]
    for i in range(12):
        body_words = generate_words(i, 40 + 30 * i)
        texts += [
            f"{text_of(body_words)}\n {line.upper() if i % 2 else line}\r\nÉ{line}\n{line}",
            text_of(
                generate_words(f"a{i}", 9),
                passage[i : 32 + 2 * i],
                generate_words(f"b{i}", i),
            ),
            text_of(
                generate_words(f"c{i}", 40 * i),
                item[i : 11 + 2 * i],
                generate_words("short item", i % 5),
            ),
        ]
    rows = [
        (i, text, "xx" if i % 7 else None, f"host{i % 3}", 0)
        for i, text in enumerate(texts)
    ]
    rows += [rows[15], rows[15], rows[0], (16, texts[18], "yy", None, None)]
    return rows + [(None, texts[21], "xx", "host0", 1), (None, texts[24]), (None,)]


def write_corpus(data_dir: Path, documents=(), benchmark=()) -> str:
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, documents), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(BENCHMARK_SCHEMA, benchmark), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def read_texts(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
