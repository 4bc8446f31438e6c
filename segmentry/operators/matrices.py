"""Text columns as sparse matrices: one row per token, with the shape of the dense matrix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.text import words
from segmentry.operators.balance import salted_join
from segmentry.operators.ranking import number_rows

# The most frequent words, up to these limits, are broadcast: at most 64 MB of text.
MAX_BROADCAST_WORDS = 1_000_000
MAX_BROADCAST_WORD_BYTES = 64


def count_words_and_lengths(texts: DataFrame, text: str) -> DataFrame:
    """The ``n_occurrences`` of each ``word``, and in rows without one, of each text ``length``."""
    # No word has a space, so a length behind one is counted by the same aggregate as the words.
    return (
        texts.select(words(text).alias("words"))
        .selectExpr("explode(array_append(words, ' ' || size(words))) AS entry")
        .groupBy("entry")
        .agg(F.count("*").alias("n_occurrences"))
        .selectExpr(
            "IF(startswith(entry, ' '), NULL, entry) AS word",
            "IF(startswith(entry, ' '), int(entry), NULL) AS length",
            "n_occurrences",
        )
    )


def get_dense_shape(
    frame: DataFrame, tokens: Column | str, tally: DataFrame | None = None
) -> dict[str, Column]:
    """The constant columns ``n_rows`` and ``max_len`` for a column of token arrays.

    For words, the :func:`tally_words` of the same texts saves the pass over ``frame``.
    """
    if tally is None:
        tally = frame.select(
            F.size(tokens).alias("length"), F.lit(1).alias("n_occurrences")
        )
    else:
        tally = tally.filter("word IS NULL")
    n_rows, max_len = tally.selectExpr(
        "coalesce(sum(n_occurrences), 0)", "max(length)"
    ).first()
    return {
        "n_rows": F.lit(n_rows).cast("bigint"),
        "max_len": F.lit(max_len).cast("int"),
    }


def build_token_matrix(texts: DataFrame, key: str, tokens: Column) -> DataFrame:
    """The cells of each text's ``tokens``, with the rows numbered in the order of their ``key``."""
    numbered = number_rows(
        texts.orderBy(key).select(key, tokens.alias("tokens")), "row_no"
    )
    cells = numbered.selectExpr(
        key, "row_no", "posexplode(tokens) AS (col_no, piece_id)"
    )
    shape = get_dense_shape(numbered, "tokens")
    return cells.select(key, "col_no", "row_no", "piece_id").withColumns(shape)


def build_vocabulary(
    texts: DataFrame, text: str, tally: DataFrame | None = None
) -> DataFrame:
    """Every distinct word with its count and a ``word_id`` from 0, most frequent first.

    The :func:`tally_words` of the same texts saves the pass over them.
    """
    if tally is None:
        tally = count_words_and_lengths(texts, text)
    counts = tally.filter("word IS NOT NULL").select("word", "n_occurrences")
    return number_rows(counts.orderBy(F.desc("n_occurrences"), "word"), "word_id")


def build_word_id_entries(
    texts: DataFrame,
    key: str,
    text: str,
    vocabulary: DataFrame,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """``key, col_no, word_id`` for every occurrence of a word of the vocabulary.

    Word counts are as skewed as keys get. The head of the vocabulary is broadcast. Only the
    occurrences of rare or very long words are shuffled, and salted, since a long one can be hot.
    The ``n_occurrences`` of the vocabulary name the hot words, which saves a pass over the texts.
    """
    in_head = f"word_id < {broadcast_words:d} AND octet_length(word) <= {MAX_BROADCAST_WORD_BYTES}"
    head = F.broadcast(vocabulary.filter(in_head))
    tail = vocabulary.filter(f"NOT ({in_head})")
    occurrences = texts.select(key, F.posexplode(words(text)).alias("col_no", "word"))
    # Both branches need the same columns of the head, so they share one broadcast.
    looked_up = occurrences.join(head, "word", "left")
    cells = looked_up.filter("word_id IS NOT NULL")
    # A stored vocabulary's statistics lead to a rare word without a read of the head.
    has_rare_words = not vocabulary.filter(f"word_id >= {broadcast_words:d}").isEmpty()
    if has_rare_words or not tail.isEmpty():
        others = looked_up.filter("word_id IS NULL").select(*occurrences.columns)
        frequent = tail.selectExpr("word", "n_occurrences AS n_rows")
        cells = cells.unionByName(
            salted_join(others, tail, ["word"], key_rows=frequent)
        )
    return cells.select(key, "col_no", "word_id")
