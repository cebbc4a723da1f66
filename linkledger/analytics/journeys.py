"""Markov chain attribution: score links by their removal effect on participant journeys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.functions import participant
from linkledger.operators.chains import BLOCK_STATES, compute_expected_returns
from linkledger.operators.joins import semi_join, join_on
from linkledger.operators.ordered import OrderedGroups
from linkledger.operators.skew import salted_join
from linkledger.operators.visitors import (
    CAMPAIGN_KEY,
    LINK_KEY,
    PERSON,
    key_by_participant_id,
    with_link,
)
from linkledger.session import checkpoint

_JOURNEY_KEYS = (*CAMPAIGN_KEY, "participant_id")

# Special states have negative ids; link states have non-negative ids.
_START, _PAID, _LOST, _POOL = -1, -2, -3, -4


def _assign_link_states(journey_links: DataFrame) -> DataFrame:
    """Assign each link a ``state`` id and count its ``journeys``.

    Links that appear in a single journey share the pooled state and record that journey in ``only_journey``.
    """
    is_shared = F.col("journeys") > 1
    links = journey_links.groupBy(*LINK_KEY).agg(
        F.count("*").alias("journeys"), F.min("participant_id").alias("first_journey")
    )
    state = F.when(is_shared, F.monotonically_increasing_id()).otherwise(_POOL)
    # Checkpoint so that the nondeterministic ids are not recomputed.
    return checkpoint(
        links.withColumns(
            {"state": state, "only_journey": F.when(~is_shared, F.col("first_journey"))}
        )
    )


def _count_transitions(
    journeys: OrderedGroups, journey_links: DataFrame, link_states: DataFrame
) -> DataFrame:
    """Count transitions between distinct states, including the start and terminal states.

    Transitions are aggregated by link first, so only the counts are joined to the state ids. Links are wrapped
    in a struct to distinguish a null link from the absence of a link.
    """
    link = F.struct("link")
    incoming = journeys.with_previous("from_link", link).rows.select(
        *CAMPAIGN_KEY, "from_link", link.alias("to_link")
    )
    last_link = F.max(F.struct("last_view", link.alias("link")))["link"]
    terminal = journey_links.groupBy(*_JOURNEY_KEYS, "paid").agg(
        last_link.alias("from_link")
    )
    transitions = incoming.unionByName(terminal, allowMissingColumns=True)
    transition_counts = transitions.groupBy(
        *CAMPAIGN_KEY, "from_link", "to_link", "paid"
    ).count()
    for link_col, state_col in (("from_link", "source"), ("to_link", "target")):
        state_lookup = link_states.select(
            *CAMPAIGN_KEY, link.alias(link_col), F.col("state").alias(state_col)
        )
        transition_counts = join_on(
            transition_counts, state_lookup, [*CAMPAIGN_KEY, link_col], "left"
        )
    return checkpoint(
        transition_counts.groupBy(
            *CAMPAIGN_KEY,
            F.coalesce("source", F.lit(_START)).alias("source"),
            F.coalesce("target", F.when(F.col("paid"), _PAID).otherwise(_LOST)).alias(
                "target"
            ),
        )
        .agg(F.sum("count").alias("taken"))
        .where("source != target")
    )


def _transition_struct(source: Column | int, target: Column | int) -> Column:
    return F.struct(
        F.lit(source).cast("long").alias("source"),
        F.lit(target).cast("long").alias("target"),
    )


def _removal_effects(transition_counts: DataFrame, block_states: int) -> DataFrame:
    """Compute the probability that a walk from the start visits each state, given that it ends in payment.

    With N the fundamental matrix (expected visit counts), a walk reaches s with probability N[start, s] / N[s, s]
    and then converts with probability N[s, paid]. One matrix inversion per campaign therefore gives the removal
    effects of all its links.
    """
    source = F.col("source")
    target = F.col("target")
    returns = F.col("returns")
    paid_campaign_counts = semi_join(
        transition_counts, transition_counts.where(target == _PAID), CAMPAIGN_KEY
    )
    outgoing_totals = paid_campaign_counts.groupBy(*CAMPAIGN_KEY, source).agg(
        F.sum("taken").alias("leaving")
    )
    transition_probs = (
        join_on(transition_counts, outgoing_totals, [*CAMPAIGN_KEY, "source"])
        .where(target != _LOST)
        .select(
            *CAMPAIGN_KEY,
            source,
            target,
            (F.col("taken") / F.col("leaving")).alias("weight"),
        )
    )
    query_pairs = F.array(
        _transition_struct(source, source),
        _transition_struct(source, _START),
        _transition_struct(_PAID, source),
        _transition_struct(_PAID, _PAID),
    )
    query_edges = outgoing_totals.select(
        *CAMPAIGN_KEY, F.inline(query_pairs), F.lit(0.0).alias("weight")
    )
    expected_visits = checkpoint(
        compute_expected_returns(
            transition_probs.unionByName(query_edges), block_states
        )
        .groupBy(
            *CAMPAIGN_KEY,
            F.when(source == _PAID, target).otherwise(source).alias("state"),
        )
        .agg(
            F.max(F.when((target == _START) & (source != _PAID), returns)).alias(
                "from_start"
            ),
            F.max(F.when(target == source, returns)).alias("from_itself"),
            F.max(F.when(source == _PAID, returns)).alias("pays"),
        )
    )
    conversion_rates = expected_visits.where(F.col("state") == _START).select(
        *CAMPAIGN_KEY, F.col("pays").alias("overall")
    )
    effect = (
        F.col("from_start") / F.col("from_itself") * F.col("pays") / F.col("overall")
    )
    clamped_effect = F.when(effect > 0, F.least(effect, F.lit(1.0))).otherwise(0.0)
    return join_on(expected_visits, conversion_rates, CAMPAIGN_KEY).select(
        *CAMPAIGN_KEY, "state", clamped_effect.alias("removal_effect")
    )


def markov_attribution(
    views: DataFrame, participants: DataFrame, block_states: int = BLOCK_STATES
) -> DataFrame:
    """Compute each link's removal effect: the share of its campaign's payments that would be lost without it.

    Only campaigns with payers are included. A journey is one participant's sequence of timestamped views of a
    campaign, ending in payment or drop-off. Links that appear in a single journey are scored together, in a row
    with ``pooled`` set to true and a null link.
    """
    dated_views = (
        with_link(views)
        .dropna(subset=[*_JOURNEY_KEYS, "created"])
        .select(*_JOURNEY_KEYS, "created", "link")
    )
    touchpoints = salted_join(
        dated_views,
        key_by_participant_id(participants, participant.is_paid().alias("paid")),
        PERSON,
    ).distinct()
    journeys = OrderedGroups.of(touchpoints, _JOURNEY_KEYS, ["created", "link"])
    journey_links = journeys.rows.groupBy(*_JOURNEY_KEYS, "paid", "link").agg(
        F.max("created").alias("last_view")
    )
    link_states = _assign_link_states(journey_links)

    is_pooled = F.col("state") == _POOL
    states = link_states.groupBy(
        *CAMPAIGN_KEY, "state", F.when(~is_pooled, F.col("link")).alias("link")
    ).agg(
        is_pooled.alias("pooled"),
        F.when(is_pooled, F.count_distinct("only_journey"))
        .otherwise(F.max("journeys"))
        .alias("journeys"),
    )
    effects = _removal_effects(
        _count_transitions(journeys, journey_links, link_states), block_states
    )
    return states.join(effects, [*CAMPAIGN_KEY, "state"]).drop("state")
