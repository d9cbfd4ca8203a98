"""Markov navigation models for next-page prediction and session anomaly scoring."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    log,
    posexplode,
    product,
    substring_index,
    when,
)

from footfall.models.classifier import is_held_out
from footfall.operators.catalogue import UNLISTED, UNTYPED, with_page_type
from footfall.operators.ordered import top_n_per_group
from footfall.operators.sessions import SESSION_KEYS, get_page_transitions
from footfall.operators.skew import broadcast_if_small
from footfall.workspace import materialize

# A context with this many transitions gets the same weight as all broader contexts combined.
CONTEXT_PRIOR_TRANSITIONS = 12


def predict_next_pages(
    visits: DataFrame, catalogue: DataFrame, top_n: int = 3
) -> DataFrame:
    """Predict the ``top_n`` next pages for each catalogue page, ignoring self-transitions and held-out visitors.

    Most pages have few views, so the model backs off through four increasingly broad contexts: the page, its page type
    within its site section, its page type, and all pages. The more transitions a context has, the more of the remaining
    weight it takes. A target's ``probability`` is its highest weighted probability in any one context.
    """
    page_type = coalesce("page_type", lit(UNTYPED))
    section = substring_index("page_path", "/", 3)
    levels = [col("page_path"), concat(page_type, section), page_type, lit("")]
    contexts = catalogue.select("page_url", posexplode(array(*levels))).toDF(
        "from_page", "level", "context"
    )
    targets = catalogue.select(col("page_url").alias("to_page"))
    transitions = (
        get_page_transitions(visits.filter(~is_held_out()))
        .filter(col("from_page") != col("to_page"))
        .join(broadcast_if_small(targets), "to_page", "semi")
        .groupBy("from_page", "to_page")
        .agg(count("*").alias("moves"))
    )
    # Add every page as a target of the broadest context so the top-N lists are full even with no transitions.
    fallbacks = targets.withColumns(
        {"level": lit(len(levels) - 1), "context": levels[-1], "moves": lit(0)}
    )
    context_keys = ["level", "context"]
    counts = materialize(
        transitions.join(contexts, "from_page")
        .unionByName(fallbacks, allowMissingColumns=True)
        .groupBy(*context_keys, "to_page")
        .agg(F.sum("moves").alias("moves"))
    )

    backoff_window = (
        Window.partitionBy("from_page")
        .orderBy("level")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    smoothed_count = col("context_moves") + CONTEXT_PRIOR_TRANSITIONS
    backoff_weight = coalesce(
        product(CONTEXT_PRIOR_TRANSITIONS / smoothed_count).over(backoff_window),
        lit(1.0),
    )
    # A page's top targets must rank near the top in one of its contexts. Keep one extra, as one may be the page itself.
    candidates = top_n_per_group(
        counts, context_keys, [desc("moves"), "to_page"], top_n + 1
    )
    probabilities = (
        contexts.join(
            counts.groupBy(*context_keys).agg(F.sum("moves").alias("context_moves")),
            context_keys,
        )
        .withColumn("per_move", backoff_weight / smoothed_count)
        .join(candidates, context_keys)
        .filter(col("from_page") != col("to_page"))
        .groupBy("from_page", col("to_page").alias("next_page"))
        .agg(F.max(col("per_move") * col("moves")).alias("probability"))
    )
    ranked = top_n_per_group(
        probabilities, ["from_page"], [desc("probability"), "next_page"], top_n
    )
    return ranked.select("from_page", "place", "next_page", "probability")


def score_session_surprisal(
    visits: DataFrame, catalogue: DataFrame, min_transitions: int = 5
) -> DataFrame:
    """Score each session by the mean negative log-likelihood of its page type transitions.

    Probabilities are estimated from all transitions, with add-one smoothing over the page types that have clicks.
    """
    typed = with_page_type(
        with_page_type(visits, catalogue, name="to_type"),
        catalogue,
        "previous_page",
        "from_type",
    )
    transition_keys = ["from_type", "to_type"]
    # Keep each session's first click, with a null from_type, because its page type counts towards the smoothing.
    session_counts = materialize(
        typed.replace([UNTYPED, UNLISTED], "other", transition_keys)
        .withColumn(
            "from_type", when(col("previous_page").isNotNull(), col("from_type"))
        )
        .groupBy(*SESSION_KEYS, *transition_keys)
        .count()
    )
    totals = materialize(
        session_counts.groupBy(*transition_keys).agg(F.sum("count").alias("taken"))
    )
    num_types = totals.select("to_type").distinct().count()
    probability = (col("taken") + 1) / (
        F.sum("taken").over(Window.partitionBy("from_type")) + num_types
    )
    surprisals = totals.dropna().select(
        *transition_keys, (-log(probability)).alias("cost")
    )
    return (
        session_counts.join(broadcast_if_small(surprisals), transition_keys)
        .groupBy(*SESSION_KEYS)
        .agg(
            F.sum("count").alias("moves"),
            (F.sum(col("count") * col("cost")) / F.sum("count")).alias("surprise"),
        )
        .filter(col("moves") >= min_transitions)
    )
