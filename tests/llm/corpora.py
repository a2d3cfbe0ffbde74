"""Small synthetic text corpora and brute-force reference helpers."""

from hashlib import sha256
from random import Random

from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row words hash count score statistics group tile node root kept original bucket spans cuts start end kind "
    "cell draw value weight probability topic n_tokens findings item shingle record payload parts segment clique"
).split()


def generate_text(seed, num_words, vocabulary=5000):
    """Generate random alphabetic words. Texts from different seeds share no passages."""
    rng = Random(seed)
    digits_to_letters = str.maketrans("0123456789", "ahimnorstu")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def replace_random_words(text, num_edits, seed):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng.random(), 1)
    return " ".join(words)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_documents_df(spark, texts, sources=None):
    """Create a multi-partition DataFrame of documents from (id, text) pairs, adding conflicting columns."""
    rows = [
        (doc_id, text, "en", (sources or {}).get(doc_id, "web"), len(text or ""))
        for doc_id, text in texts
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(3).checkpoint()
    )


def collect_by_key(df, *columns):
    """Collect the given columns into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.collect()
    values_by_key = {row[0]: tuple(row[name] for name in columns) for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def compute_expected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}


def digest(text):
    return sha256(text.encode()).hexdigest()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
