"""Models learned from the sales: customer segments, amount prediction,
revenue forecast, repurchase propensity and anomaly scores.

Training data is prepared with DataFrame operations and the fitting runs on
Spark (MLlib, or aggregates whose per-group size is bounded by the calendar
or by a fixed number of clusters). Only model parameters (a handful of
centres, coefficients or per-group statistics) reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlake.operators.joins import join_on_counted_side
from carlake.plans.analytics import DAY_MICROS

# -- Customer segments --------------------------------------------------------

RFM_FEATURES = ["f_frequencia", "f_valor", "f_recencia"]


def rfm_features(rfm: DataFrame) -> DataFrame:
    """Log frequency, log value in thousands and recency in years; NULLs as 0."""
    return rfm.select(
        "cliente_id",
        F.coalesce(F.log1p(F.col("compras").cast("double")), F.lit(0.0)).alias("f_frequencia"),
        F.coalesce(F.log1p(F.col("valor_total").cast("double") / 1000.0), F.lit(0.0)).alias("f_valor"),
        F.coalesce(F.col("dias_desde_ultima").cast("double") / 365.0, F.lit(0.0)).alias("f_recencia"),
    )


def _nearest(centres: list[list[float]], features: list[str]) -> Column:
    """Index of the nearest centre (first one on ties), as a column expression."""
    dists = [_squared_distance(c, features) for c in centres]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        best = F.when(dists[j] < best_d, F.lit(j)).otherwise(best)
        best_d = F.least(best_d, dists[j])
    return best


def _squared_distance(centre: list[float], features: list[str]) -> Column:
    return reduce(lambda a, b: a + b, [(F.col(f) - F.lit(centre[i])) ** 2 for i, f in enumerate(features)])


def kmeans_segments(features: DataFrame, k: int = 5, seed: int = 7, tolerance: float = 1e-9) -> DataFrame:
    """Segments 0..k-1 minimising the within-segment sum of squares.

    MLlib's k-means|| finds the centres; Lloyd steps then continue (centres
    broadcast as literals, means by a k-row aggregate) until the means of the
    assignment are the centres themselves, to within ``tolerance``, so every customer ends nearest to
    its own segment's mean. A segment left empty is re-seeded with the
    customer farthest from its own centre, so none stays empty while there
    are at least k distinct customers. ``features`` should be stored or
    checkpointed: it is scanned once per step.
    """
    assembled = VectorAssembler(inputCols=RFM_FEATURES, outputCol="_x").transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="_x", maxIter=50, tol=1e-9).fit(assembled)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centres) < k:
        centres.append(list(centres[-1]))
    while True:
        assigned = features.withColumn("segmento", _nearest(centres, RFM_FEATURES))
        stats = assigned.groupBy("segmento").agg(*[F.avg(f).alias(f) for f in RFM_FEATURES]).collect()
        means = {r["segmento"]: [r[f] for f in RFM_FEATURES] for r in stats}
        empty = [j for j in range(k) if j not in means]
        if empty:
            own = F.lit(0.0)
            for j, c in enumerate(centres):
                own = F.when(F.col("segmento") == j, _squared_distance(c, RFM_FEATURES)).otherwise(own)
            far = assigned.withColumn("_d", own).agg(F.max_by(F.struct(*RFM_FEATURES), F.col("_d")).alias("p")).first()["p"]
            updated = [means.get(j, centres[j]) for j in range(k)]
            updated[empty[0]] = [far[f] for f in RFM_FEATURES]
            if updated == centres:
                break
            centres = updated
            continue
        updated = [means[j] for j in range(k)]
        shift = max(abs(a - b) for c, u in zip(centres, updated) for a, b in zip(c, u))
        centres = updated
        if shift <= tolerance:
            break
    return features.select("cliente_id", _nearest(centres, RFM_FEATURES).cast("int").alias("segmento"))


# -- Amount paid --------------------------------------------------------------

def sale_amount_model(fact: DataFrame, dim_veiculos: DataFrame, prior_sales: float = 30.0, accuracy: int = 10_000) -> DataFrame:
    """Predict the amount paid for held-out sales (``venda_id % 10 == 0``).

    The amount is close to a vehicle-specific share of its list price, with
    heavy tails (negative and far-off amounts), so the model is an L1 fit:
    the median ratio of paid to list price per vehicle, drawn towards the
    overall median ratio as if ``prior_sales`` more sales had that one, and
    median amounts where there is no list price. Medians come
    from mergeable quantile sketches, one aggregate per vehicle.
    """
    prices = dim_veiculos.select("veiculo_id", "valor_sugerido")
    rows = join_on_counted_side(fact.distinct(), prices, "veiculo_id", "left", prices.count())
    train = rows.where(F.col("valor_venda").isNotNull() & (F.col("venda_id") % 10 != 0))
    test = rows.where(F.col("venda_id") % 10 == 0)
    ratio = F.col("valor_venda").cast("double") / F.col("valor_sugerido").cast("double")
    priced = F.col("valor_sugerido") > 0
    overall_ratio = train.select(F.percentile_approx(F.when(priced, ratio), 0.5, accuracy)).scalar()
    overall_amount = train.select(F.percentile_approx(F.col("valor_venda").cast("double"), 0.5, accuracy)).scalar()
    per_vehicle = train.groupBy("veiculo_id").agg(
        F.count(F.when(priced, 1)).alias("_n"),
        F.percentile_approx(F.when(priced, ratio), 0.5, accuracy).alias("_rv"),
        F.percentile_approx(F.col("valor_venda").cast("double"), 0.5, accuracy).alias("_av"),
    )
    scored = test.join(per_vehicle, "veiculo_id", "left").withColumn("_r", overall_ratio).withColumn("_a", overall_amount)
    own = F.coalesce("_n", F.lit(0))
    blended = (own * F.coalesce("_rv", "_r") + prior_sales * F.col("_r")) / (own + prior_sales)
    by_price = F.col("valor_sugerido").cast("double") * blended
    prediction = F.when(priced & F.col("_r").isNotNull(), by_price).otherwise(F.coalesce(F.col("_av"), F.col("_a")))
    return scored.groupBy("venda_id").agg(F.first(prediction).alias("previsto"))


# -- Monthly revenue forecast ---------------------------------------------------

def revenue_forecast(monthly: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast each dealership's revenue for the ``horizon`` months after the last month with sales.

    forecast = level x season x growth, where ``level`` is the dealership's
    mean monthly revenue over the last twelve months, or over the months since
    its first sale if those are fewer (0 without recent sales), ``season`` the
    network-wide weight of that calendar month (each month's revenue over the
    mean month of its year, averaged over the years), and ``growth`` the
    network's last twelve months over the twelve before, carried from the
    middle of the level window to the forecast month. Seasonality and growth
    are pooled over the network because one dealership-month is too noisy to
    estimate them; they come from a few dozen monthly totals. Per-dealership
    work is bounded by the calendar.
    """
    rows = monthly.where(F.col("mes_venda").isNotNull() & F.col("faturamento").isNotNull())
    end = rows.select(F.max("mes_venda")).scalar()
    back = F.months_between(end, F.col("mes_venda")).cast("int")
    network = rows.groupBy("mes_venda").agg(F.sum("faturamento").cast("double").alias("_net"))
    yearly = network.groupBy(F.year("mes_venda").alias("_y")).agg(F.avg("_net").alias("_year_mean"),
                                                                   F.count(F.lit(1)).alias("_months"))
    season = (
        network.join(yearly, F.year("mes_venda") == F.col("_y"))
        .where(F.col("_months") == 12)
        .groupBy(F.month("mes_venda").alias("_m"))
        .agg(F.avg(F.col("_net") / F.col("_year_mean")).alias("_season"))
    )
    recent = network.withColumn("_back", back)
    growth = recent.select(
        F.coalesce(
            F.sum(F.when(F.col("_back") < 12, F.col("_net")))
            / F.sum(F.when((F.col("_back") >= 12) & (F.col("_back") < 24), F.col("_net"))),
            F.lit(1.0),
        )
    ).scalar()
    recent_sum = F.coalesce(F.sum(F.when(F.col("_back") < 12, F.col("faturamento"))).cast("double"), F.lit(0.0))
    level = rows.withColumn("_back", back).groupBy("concessionaria_id").agg(
        (recent_sum / F.least(F.lit(12), F.max("_back") + 1)).alias("_level")
    )
    targets = level.select(
        "concessionaria_id", "_level", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("passo")
    ).withColumn("mes_venda", F.add_months(F.lit(end).cast("date"), F.col("passo")).cast("timestamp_ntz"))
    out = targets.join(season, F.month("mes_venda") == F.col("_m"), "left")
    drift = F.pow(F.greatest(growth, F.lit(0.0)), (F.col("passo") + 5.5) / 12.0)
    forecast = F.col("_level") * F.coalesce(F.col("_season"), F.lit(1.0)) * drift
    return out.select("concessionaria_id", "mes_venda", F.col("passo").cast("int").alias("passo"),
                      forecast.alias("faturamento_previsto"))


# -- Repurchase propensity --------------------------------------------------------

PROPENSITY_FEATURES = ["compras", "log_valor", "dias_desde_ultima", "dias_desde_primeira", "meses_ativos"]


def customer_history(fact: DataFrame, as_of: str) -> DataFrame:
    """Purchase features of each customer from the sales strictly before ``as_of``."""
    cut = F.lit(as_of).cast("timestamp_ntz")
    rows = fact.where(F.col("cliente_id").isNotNull() & F.col("data_venda").isNotNull() & (F.col("data_venda") < cut))

    def days(c: Column) -> Column:
        return F.timestamp_diff("MICROSECOND", c, cut).cast("double") / DAY_MICROS

    return rows.groupBy("cliente_id").agg(
        F.count_distinct("venda_id").cast("double").alias("compras"),
        F.log1p(F.greatest(F.coalesce(F.sum("valor_venda").cast("double"), F.lit(0.0)), F.lit(0.0)) / 1000.0)
        .alias("log_valor"),
        days(F.max("data_venda")).alias("dias_desde_ultima"),
        days(F.min("data_venda")).alias("dias_desde_primeira"),
        F.count_distinct(F.trunc(F.col("data_venda").cast("date"), "month")).cast("double").alias("meses_ativos"),
    )


def repurchase_propensity(fact: DataFrame, clientes: DataFrame, as_of: str = "2025-01-01",
                          horizon_months: int = 12) -> DataFrame:
    """Probability that each customer buys again within ``horizon_months`` after ``as_of``.

    Trained on the same features taken one horizon earlier, labelled by
    whether the customer bought in the following horizon; scored on the
    features at ``as_of``. Customers without purchases get the model's score
    for an empty history.
    """
    train_at = F.add_months(F.lit(as_of).cast("date"), -horizon_months)
    train_cut = fact.sparkSession.range(1).select(train_at.cast("string")).first()[0]
    history = customer_history(fact, train_cut)
    later = fact.where(
        F.col("cliente_id").isNotNull()
        & (F.col("data_venda") >= F.lit(train_cut).cast("timestamp_ntz"))
        & (F.col("data_venda") < F.lit(as_of).cast("timestamp_ntz"))
    ).select("cliente_id").distinct().withColumn("label", F.lit(1.0))
    train = history.join(later, "cliente_id", "left").fillna({"label": 0.0})
    assembler = VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="features")
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(assembler.transform(train))
    current = clientes.select(F.col("id_clientes").alias("cliente_id")).distinct().join(
        customer_history(fact, as_of), "cliente_id", "left"
    ).fillna({"compras": 0.0, "log_valor": 0.0, "dias_desde_ultima": 3650.0, "dias_desde_primeira": 0.0,
              "meses_ativos": 0.0})
    scored = model.transform(assembler.transform(current))
    return scored.select("cliente_id", vector_to_array("probability")[1].alias("probabilidade"))


# -- Sale anomaly scores ---------------------------------------------------------------

def sale_anomaly_scores(fact: DataFrame, dim_veiculos: DataFrame, dim_vendedores: DataFrame,
                        accuracy: int = 10_000) -> DataFrame:
    """Unsupervised anomaly score per sale from three robust signals.

    - amount: distance of log(paid / list price) from its vehicle's median,
      in units of the vehicle's median absolute deviation;
    - timing: distance of the entry delay (days from sale to entry) from the
      overall median, in median absolute deviations;
    - seller-dealership pattern: when the sale is not at the seller's current
      dealership, how rare that pair is for the seller, as minus the log of
      the pair's share of the seller's sales (a one-in-a-hundred pair scores
      about 4.6, a habitual one near 0).

    ``score`` is the Euclidean norm of the three. Medians come from quantile
    sketches, aggregated per vehicle and per seller.
    """
    prices = dim_veiculos.select("veiculo_id", "valor_sugerido")
    sales = join_on_counted_side(fact.distinct(), prices, "veiculo_id", "left", prices.count())
    log_ratio = F.when((F.col("valor_venda") > 0) & (F.col("valor_sugerido") > 0),
                       F.log(F.col("valor_venda").cast("double") / F.col("valor_sugerido").cast("double")))
    delay = F.timestamp_diff("MICROSECOND", F.col("data_venda"), F.col("data_inclusao")).cast("double") / DAY_MICROS
    base = sales.select("venda_id", "veiculo_id", "concessionaria_id", "vendedor_id", log_ratio.alias("_lr"),
                        delay.alias("_delay"), F.col("valor_venda"))
    med = base.groupBy("veiculo_id").agg(F.percentile_approx("_lr", 0.5, accuracy).alias("_m_lr"))
    with_med = base.join(med, "veiculo_id", "left").withColumn("_dev_lr", F.abs(F.col("_lr") - F.col("_m_lr")))
    mad = with_med.groupBy("veiculo_id").agg(F.percentile_approx("_dev_lr", 0.5, accuracy).alias("_mad_lr"))
    delay_median = base.select(F.percentile_approx("_delay", 0.5, accuracy)).scalar()
    delay_mad = base.select(F.percentile_approx(F.abs(F.col("_delay") - delay_median), 0.5, accuracy)).scalar()
    pairs = base.where(F.col("vendedor_id").isNotNull()).groupBy("vendedor_id", "concessionaria_id").agg(
        F.count(F.lit(1)).alias("_pair"))
    per_seller = pairs.groupBy("vendedor_id").agg(F.sum("_pair").alias("_seller"))
    current = dim_vendedores.select("vendedor_id", F.col("concessionaria_id").alias("_home")).dropDuplicates(["vendedor_id"])
    scored = (
        with_med.join(mad, "veiculo_id", "left")
        .withColumn("_m_d", delay_median).withColumn("_mad_d", delay_mad)
        .join(pairs, ["vendedor_id", "concessionaria_id"], "left")
        .join(per_seller, "vendedor_id", "left")
        .join(current, "vendedor_id", "left")
    )
    z_amount = F.coalesce(F.col("_dev_lr") / F.greatest(F.col("_mad_lr"), F.lit(1e-6)), F.lit(0.0))
    z_amount = F.when(F.col("valor_venda") <= 0, F.lit(10.0)).otherwise(z_amount)
    z_delay = F.coalesce(F.abs(F.col("_delay") - F.col("_m_d")) / F.greatest(F.col("_mad_d"), F.lit(1e-6)), F.lit(0.0))
    away = F.col("_home").isNotNull() & F.col("concessionaria_id").isNotNull() & (F.col("_home") != F.col("concessionaria_id"))
    rarity = F.when(away, -F.log(F.col("_pair").cast("double") / F.col("_seller"))).otherwise(F.lit(0.0))
    out = scored.select("venda_id", z_amount.alias("desvio_valor"), z_delay.alias("desvio_atraso"),
                        F.coalesce(rarity, F.lit(0.0)).alias("raridade_vendedor"))
    score = F.sqrt(F.col("desvio_valor") ** 2 + F.col("desvio_atraso") ** 2 + F.col("raridade_vendedor") ** 2)
    return out.withColumn("score", score)
