"""Graph analytics: compromised merchants, fraud rings, risk propagation and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardmart.analytics.accounts import select_card_transactions
from cardmart.functions.aggregates import IS_FRAUD, percent, total
from cardmart.functions.folding import fold_case_and_accents
from cardmart.functions.sql import derive_columns, aliased_columns
from cardmart.operators.components import connected_components, link_by_shared_token
from cardmart.operators.dimensions import attach_surrogate_key
from cardmart.operators.similarity import link_keys_within_one_edit
from cardmart.operators.summaries import join_summary
from cardmart.schema import CUSTOMERS, MERCHANT_KEY_COLUMNS
from cardmart.scratch import materialize

FULL_CARD_LENGTH = 16

# Number of merchant-card-merchant iterations between checkpoints that truncate the query plan.
_ITERATIONS_PER_CHECKPOINT = 5


def _assign_node_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Assign a compact id to each row, and materialize the result so that the ids stay stable."""
    return materialize(
        derive_columns(df, **{id_column: "monotonically_increasing_id()"})
    )


def compromised_merchants(
    transactions: DataFrame, window_days: int = 30, min_exposed: int = 2
) -> DataFrame:
    """Find likely points of compromise: merchants where several cards paid shortly before their first fraud."""
    card_transactions = materialize(
        select_card_transactions(transactions).select(
            "card", "tx_date", *MERCHANT_KEY_COLUMNS, "es_fraude"
        )
    )
    first_frauds = (
        card_transactions.where(IS_FRAUD)
        .groupBy("card")
        .agg(*aliased_columns(first_fraud="min(tx_date)"))
    )
    exposure_date = (
        f"if(datediff(first_fraud, tx_date) BETWEEN 1 AND {window_days}, tx_date, NULL)"
    )
    card_exposures = (
        join_summary(
            card_transactions.where("es_fraude = 0"), first_frauds, "card", "left"
        )
        .groupBy(*MERCHANT_KEY_COLUMNS, "card")
        .agg(
            *aliased_columns(
                first=f"min({exposure_date})", last=f"max({exposure_date})"
            )
        )
    )
    merchants = card_exposures.groupBy(*MERCHANT_KEY_COLUMNS).agg(
        *aliased_columns(
            exposed_cards="count(first)",
            card_count="count(*)",
            exposed_pct=percent("count(first)", "count(*)"),
            first_exposure="min(first)",
            last_exposure="max(last)",
        )
    )
    return merchants.where(f"exposed_cards >= {min_exposed}")


def fraud_rings(
    transactions: DataFrame, min_frauds: int = 2, min_fraud_pct: int = 20
) -> DataFrame:
    """Find rings of cards transitively connected by fraud at suspect merchants, one row per card.

    A merchant is suspect if it has at least ``min_frauds`` frauds and a fraud rate of at least
    ``min_fraud_pct`` percent. The ring id is the ring's lowest card number.
    """
    # A merchant's non-fraud rows all collapse into a single group with a null card.
    grouped = select_card_transactions(transactions).groupBy(
        *MERCHANT_KEY_COLUMNS, *aliased_columns(card=f"if({IS_FRAUD}, card, NULL)")
    )
    pair_totals = materialize(
        grouped.agg(*aliased_columns(rows="count(*)", amount=total("amount")))
    )
    merchants = pair_totals.groupBy(*MERCHANT_KEY_COLUMNS).agg(
        *aliased_columns(rows="sum(rows)", frauds="sum(if(card IS NULL, 0, rows))")
    )
    is_suspect = f"frauds >= {min_frauds} AND 100 * frauds >= {min_fraud_pct} * rows"
    suspect_merchants = _assign_node_ids(
        merchants.where(is_suspect).select(*MERCHANT_KEY_COLUMNS), "merchant"
    )
    edges = pair_totals.where("card IS NOT NULL").join(
        suspect_merchants, list(MERCHANT_KEY_COLUMNS)
    )
    edges = materialize(edges.select("card", "merchant", "amount"))

    components = connected_components(
        suspect_merchants.select("merchant"),
        "merchant",
        link_by_shared_token(edges, "merchant", "card"),
    )
    component_edges = edges.join(components, "merchant")
    cards = component_edges.groupBy("component", "card").agg(
        *aliased_columns(amount="sum(amount)")
    )
    ring_aggs = aliased_columns(
        ring_id="min(card)", ring_cards="count(*)", ring_amount="sum(amount)"
    )
    rings = cards.groupBy("component").agg(*ring_aggs)
    rings = rings.join(
        components.groupBy("component").agg(
            *aliased_columns(ring_merchants="count(*)")
        ),
        "component",
    )
    members = join_summary(cards, rings, "component")
    return members.select(
        "card", "ring_id", "ring_cards", "ring_merchants", "ring_amount"
    )


def score_merchant_risk(
    transactions: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score merchants by proximity to defrauded cards, using ``steps`` steps of personalised PageRank.

    The defrauded cards share a total base score of 1. In each step, a node receives ``1 - damping`` of its
    base score plus ``damping`` of its neighbours' contributions. The card-merchant graph is bipartite, so
    the final merchant scores depend on only one side per step, and only that side is computed.
    """
    if steps < 1:
        raise ValueError("It takes at least one step for risk to reach a merchant.")
    pairs = materialize(
        transactions.groupBy("numero_enmascarado", *MERCHANT_KEY_COLUMNS).agg(
            *aliased_columns(hit=f"any({IS_FRAUD})")
        )
    )
    cards = pairs.groupBy("numero_enmascarado").agg(
        *aliased_columns(merchant_count="count(*)", base="int(any(hit))")
    )
    cards = _assign_node_ids(cards, "card")
    merchants = _assign_node_ids(
        pairs.groupBy(*MERCHANT_KEY_COLUMNS).agg(
            *aliased_columns(card_count="count(*)")
        ),
        "merchant",
    )
    joined = pairs.join(cards, "numero_enmascarado").join(
        merchants, list(MERCHANT_KEY_COLUMNS)
    )
    edges = materialize(
        joined.select("card", "merchant_count", "base", "merchant", "card_count")
    )

    # Grouping by more than the next join key forces that join to shuffle both sides, which Spark's
    # skew join optimization needs in order to split the edges of a hot card or merchant.
    def propagate_to_merchants(card_scores: DataFrame) -> DataFrame:
        contributions = edges.join(card_scores, "card").groupBy(
            "merchant", "card_count"
        )
        return contributions.agg(
            *aliased_columns(score=f"{damping}D * sum(score / merchant_count)")
        ).select("merchant", "score")

    def propagate_to_cards(merchant_scores: DataFrame) -> DataFrame:
        contributions = edges.join(merchant_scores, "merchant").groupBy("card", "base")
        score_expr = f"{1 - damping}D * base + {damping}D * sum(score / card_count)"
        return contributions.agg(*aliased_columns(score=score_expr)).select(
            "card", "score"
        )

    defrauded_cards = cards.where("base = 1")
    scores = propagate_to_merchants(
        defrauded_cards.selectExpr(
            "card", f"{1 if steps % 2 else 1 - damping}D AS score"
        )
    )
    for iteration in range(1, (steps + 1) // 2):
        scores = propagate_to_merchants(propagate_to_cards(scores))
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    risk_score_expr = (
        f"coalesce(score, 0) / {max(defrauded_cards.count(), 1)} AS risk_score"
    )
    return merchants.join(scores, "merchant", "left").selectExpr(
        *MERCHANT_KEY_COLUMNS, "card_count", risk_score_expr
    )


def customer_identities(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Cluster customer dimension records that were split by typos, missing values or changed attributes.

    Records are linked by a shared full card number, or by the same normalized name and birth date.
    Links are transitive, so different people who share a card end up in the same cluster.
    """
    full_card_transactions = transactions.where(
        f"length(numero_enmascarado) = {FULL_CARD_LENGTH}"
    )
    card_tokens = attach_surrogate_key(
        full_card_transactions, CUSTOMERS, customers
    ).selectExpr("id_cliente", "numero_enmascarado AS token")
    # The hyphens in the date prevent these tokens from colliding with card numbers.
    with_birth_date = customers.where("fecha_nacimiento IS NOT NULL")
    person_tokens = with_birth_date.selectExpr(
        "id_cliente",
        f"concat(string(fecha_nacimiento), {fold_case_and_accents('nombre')}) AS token",
    )
    edges = link_by_shared_token(
        materialize(card_tokens.distinct().union(person_tokens)), "id_cliente", "token"
    )
    members = connected_components(customers.select("id_cliente"), "id_cliente", edges)
    clusters = members.groupBy("component").agg(
        *aliased_columns(group_id="min(id_cliente)", group_size="count(*)")
    )
    return join_summary(members, clusters, "component").drop("component")


def cluster_merchant_spellings(transactions: DataFrame) -> DataFrame:
    """Cluster merchants within a category by transitively linking keys that are one edit apart.

    ``canonical_key`` is the cluster's most frequent key, with ties broken by sort order.
    """
    merchants = _assign_node_ids(
        transactions.groupBy(*MERCHANT_KEY_COLUMNS).agg(
            *aliased_columns(tx_count="count(*)")
        ),
        "merchant",
    )
    edges = link_keys_within_one_edit(
        merchants, "merchant", "id_categoria_comercio", "comercio_key"
    )
    members = connected_components(merchants, "merchant", edges)
    clusters = members.groupBy("component").agg(
        *aliased_columns(
            canonical_key="min_by(comercio_key, struct(-tx_count, comercio_key))",
            group_size="count(*)",
        )
    )
    return join_summary(members, clusters, "component").drop("component", "merchant")
