"""Sample documents and test helpers. All text is synthetic, including the malformed and edge-case samples."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from importlib.resources import files
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or ing tion".split(),
    "de": "ch en er sch ein ung keit über ä ö pf tz ge be ver ß".split(),
    "fr": "le en é è eau que ment oi ai re tion ou ier eux ê elle".split(),
    "ru": "на то по ст ов ени ко ра ли ны ть ся ж щ ы я".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "Two WORDS",
    "12 345 -- ?!",
    "  spaces   before,\tinside  and after  \n\n",
    "İstanbul ÀÉÎ ß Kelvin no break　 wide \u0085 next\x1cfield",
    "日本語のテキスト 🙂🙂 𝔘𝔫𝔦 é \x00 nul �",
    "it's they'll 'tis <|endoftext|> a<|endoftext|> b <s> </s> <unk> <0x41>",
]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "fingerprint node root bucket component_id content host line lines removed words kept spans cut runs found score "
    "label place ids start length template shape purity copies filters was_null _key_hash"
).split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return a near-duplicate of ``text`` with randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def make_documents_table(rows: Mapping[int, str | None] | Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from a ``{doc_id: text}`` mapping or ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row))
        for row in (rows.items() if isinstance(rows, Mapping) else rows)
    ]
    return pa.Table.from_pylist(
        [{**row, "n_chars": len(row["text"] or "")} for row in records], DOCUMENT_SCHEMA
    )


def make_documents_df(
    spark: SparkSession,
    rows: Mapping[int, str | None] | Iterable[tuple],
    partitions: int = 3,
) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows)).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("the caller's") for name in CONFLICTING_COLUMNS})


def write_tables(path: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


def get_test_data_path(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_test_table(name: str, scale: str = "sf0.01") -> pa.Table:
    return pq.read_table(os.path.join(get_test_data_path(scale), f"{name}.parquet"))


def load_texts_with_edge_cases(scale: str = "sf0.001") -> dict[int, str | None]:
    table = read_test_table("documents", scale)
    return {
        **dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())),
        **dict(enumerate(EDGE_CASE_TEXTS, -100)),
    }


def load_llm_sql(name: str) -> str:
    return files("musterbook.llm").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
