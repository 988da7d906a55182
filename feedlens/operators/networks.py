"""Networks of accounts that post the same texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import normalise_text
from feedlens.operators.components import connected_components
from feedlens.sources.tables import stored


def repost_networks(posts: DataFrame) -> DataFrame:
    """(poster_name, network, poster_count, shared_texts) for posters that share a text with another.

    posts: cleaned posts. A text is a title and a description, compared without case
    and spacing. network: the first poster's name, in code-point order, that shared
    texts lead to over any number of posters.

    Each poster of a text is linked with the text's first poster only, so a text that
    very many post makes as many links as it has posters, not all their pairs.
    """
    title, description = normalise_text("title"), normalise_text("description")
    text = F.sha2(F.to_json(F.struct(title.alias("t"), description.alias("d"))), 256)
    carried = stored(posts.where(F.col("poster_name").isNotNull() & F.col("title").isNotNull()
                                 & F.col("description").isNotNull() & ((title != "") | (description != "")))
                     .select("poster_name", text.alias("text")).distinct(), "poster-texts")
    shared = (carried.groupBy("text").agg(F.min("poster_name").alias("first"), F.count("*").alias("posters"))
              .where("posters > 1").select("text", "first"))
    links = stored(carried.join(shared, "text").select("poster_name", "first"), "shared-texts")
    networks = connected_components(links.select(F.col("poster_name").alias("a"), F.col("first").alias("b")))
    sizes = networks.groupBy("component").agg(F.count("*").alias("poster_count"))
    counts = links.groupBy("poster_name").agg(F.count("*").alias("shared_texts"))
    return (networks.join(sizes, "component").withColumnsRenamed({"node": "poster_name", "component": "network"})
            .join(counts, "poster_name").select("poster_name", "network", "poster_count", "shared_texts"))
