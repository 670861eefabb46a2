"""Helpers for building small test corpora. All words, texts and defects are synthetic."""

import random
import re

import duckdb

from ordermill import plain_sql
from ordermill.session import create_local_dataframe

SYLLABLES = {
    "north": "ka ri tuk sel ven kai lu hen ski ot".split(),
    "south": "ba do mé ço pra gui ão bel za mo".split(),
    "east": "жи ва ко ли да ну ст ре мо пу".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO\tthree\nfour",
    "no\xa0break\u2003em\x1fsep\x85next",
    "ÉCOLE école İi 😀😀 e\u0301 \x00",
    "12345 67 <|endoftext|> it's",
]


def generate_text(seed, n_words=120, language="north"):
    """Generate sentences and lines of synthetic words, weighted toward short words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def generate_low_quality_text(seed, n_words=120):
    """Generate text that is all caps, symbol-heavy or formatted like a navigation menu."""
    words = generate_text(seed, n_words).split()
    variants = "!! ".join(words).upper(), "$$$ ".join(words), " | ".join(words)
    return variants[seed % len(variants)]


def create_documents_df(spark, texts):
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")


def add_conflicting_columns(df, *names):
    """Add string columns whose names collide with an operator's internal or output columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b")))


def split_words(text, lower=False):
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "") if lower else text
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def run_reference_sql(name, **tables):
    """Run one of the library's plain SQL queries in DuckDB against the given Arrow tables."""
    with duckdb.connect() as connection:
        for table_name, arrow_table in tables.items():
            connection.register(table_name, arrow_table)
        return connection.sql(plain_sql.render_sql(name)).to_arrow_table()
