"""Term statistics over a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Token separators: every run of characters that are neither letters nor decimal digits.
TOKEN_SPLIT = r"[^\p{L}\p{Nd}]+"
#: A term is common when it makes up over one in so many (document, term) rows; so there are fewer than this.
COMMON = 1000


def tfidf(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Term counts and TF-IDF weights with idf = ln((N + 1) / (df + 1)), no vocabulary cap.

    The corpus is tokenised once, into stored counts per document and term.  Common terms, fewer than
    ``COMMON`` at any corpus size, are broadcast to their rows where they lie; only the rows of the
    others are shuffled by term, so no task gets a large share of them.
    """
    tokens = docs.select(key, F.explode(F.split(F.lower(F.col(text)), TOKEN_SPLIT)).alias("term")) \
        .where(F.col("term") != "")
    tf = tokens.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf")).checkpoint()
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    common = F.broadcast(df.where(F.col("df") * COMMON > tf.count()))
    rare = tf.join(common, "term", "left_anti").join(df, "term")
    n = docs.count()
    idf = F.ln(F.lit(n + 1.0) / (F.col("df") + F.lit(1.0)))
    return tf.join(common, "term").unionByName(rare) \
        .select(key, "term", "tf", "df", idf.alias("idf"), (F.col("tf") * idf).alias("tfidf"))
