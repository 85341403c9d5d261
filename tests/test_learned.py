import math

import pytest
from pyspark.sql import functions as F

from carlake.jobs import analytics, learned
from carlake.plans import analytics as analytics_plans
from carlake.plans import learning
from tests.oracle import duck


def test_approx_distinct_customers_within_error(spark, sf01):
    got = {(r[0], r[1]): r[2] for r in learned.approx_distinct_customers_by_dealership_month(spark, sf01).collect()}
    _, exact = duck("""SELECT id_concessionarias, CAST(date_trunc('month', data_venda) AS TIMESTAMP), count(DISTINCT id_clientes)
                       FROM vendas GROUP BY 1, 2""", sf01)
    assert len(got) == len(exact)
    errors = [abs(got[(a, b)] - n) / max(n, 1) for a, b, n in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_percentiles_rank_within_one_percent(spark, sf01):
    got = {r["tipo"]: (r["mediana"], r["p90"]) for r in learned.approx_amount_percentiles_by_type(spark, sf01).collect()}
    _, rows = duck("""SELECT upper(trim(c.tipo)), CAST(v.valor_pago AS DECIMAL(10,2)) FROM vendas v JOIN veiculos c
                      ON v.id_veiculos = c.id_veiculos WHERE v.valor_pago IS NOT NULL""", sf01)
    groups = {}
    for t, v in rows:
        groups.setdefault(t, []).append(v)
    assert set(groups) == set(got)
    for t, values in groups.items():
        values.sort()
        n = len(values)
        for answer, q in zip(got[t], (0.5, 0.9)):
            lo = sum(v < answer for v in values)
            hi = sum(v <= answer for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (t, q)


def test_frequent_vehicles(spark, sf01):
    got = {r[0]: r[1] for r in learned.approx_frequent_vehicles(spark, sf01).collect()}
    _, counts = duck("SELECT id_veiculos, count(*) FROM vendas WHERE id_veiculos IS NOT NULL GROUP BY 1", sf01)
    _, [(n,)] = duck("SELECT count(*) FROM vendas", sf01)
    for vid, c in counts:
        if c >= 0.01 * n:
            assert vid in got and abs(got[vid] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert vid not in got


def test_sample_is_stratified_and_repeatable(spark, sf01):
    first = learned.sample_sales_by_dealership(spark, sf01)
    again = learned.sample_sales_by_dealership(spark, sf01)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    kept = {}
    for r in first.collect():
        kept[r["id_concessionarias"]] = kept.get(r["id_concessionarias"], 0) + 1
    _, strata = duck("SELECT id_concessionarias, count(*) FROM vendas GROUP BY 1", sf01)
    for key, n in strata:
        expected = 0.01 * n
        assert abs(kept.get(key, 0) - expected) <= 4 * math.sqrt(expected) + 1


def test_kmeans_segments_are_stable_and_full(spark, sf01):
    segments = learned.customer_segments_kmeans(spark, sf01)
    feats = learning.rfm_features(analytics.customer_rfm(spark, sf01)).join(segments, "cliente_id").collect()
    assert len(feats) == analytics.customer_rfm(spark, sf01).count()
    by_seg = {}
    for r in feats:
        by_seg.setdefault(r["segmento"], []).append([r[f] for f in learning.RFM_FEATURES])
    assert sorted(by_seg) == [0, 1, 2, 3, 4]
    means = {s: [sum(col) / len(col) for col in zip(*pts)] for s, pts in by_seg.items()}
    for s, pts in by_seg.items():
        for p in pts:
            own = sum((a - b) ** 2 for a, b in zip(p, means[s]))
            assert all(own <= sum((a - b) ** 2 for a, b in zip(p, m)) + 1e-6 for m in means.values())


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_amount_model_beats_vehicle_mean_baseline(spark, folder, request):
    d = request.getfixturevalue(folder)
    predicted = {r["venda_id"]: r["previsto"] for r in learned.sale_amount_model(spark, d).collect()}
    _, rows = duck("""WITH f AS (SELECT DISTINCT id_vendas, id_veiculos, CAST(valor_pago AS DECIMAL(10,2)) AS v FROM vendas),
      tr AS (SELECT * FROM f WHERE v IS NOT NULL AND id_vendas % 10 <> 0),
      m AS (SELECT id_veiculos, avg(v) AS mv FROM tr GROUP BY 1)
      SELECT t.id_vendas, CAST(t.v AS DOUBLE), CAST(coalesce(m.mv, (SELECT avg(v) FROM tr)) AS DOUBLE)
      FROM f t LEFT JOIN m ON t.id_veiculos = m.id_veiculos WHERE t.id_vendas % 10 = 0 AND t.v IS NOT NULL""", d)
    model_mae = sum(abs(predicted[i] - v) for i, v, _ in rows) / len(rows)
    base_mae = sum(abs(b - v) for _, v, b in rows) / len(rows)
    assert model_mae <= 1.05 * base_mae


def test_forecast_three_months_per_dealership(spark, sf01):
    rows = learned.revenue_forecast_by_dealership(spark, sf01).collect()
    per = {}
    for r in rows:
        per.setdefault(r["concessionaria_id"], []).append(r["passo"])
    assert all(sorted(v) == [1, 2, 3] for v in per.values())
    assert all(r["faturamento_previsto"] is not None and r["faturamento_previsto"] >= 0 for r in rows)


def test_propensity_scores_every_customer(spark, sf01):
    rows = learned.repurchase_propensity(spark, sf01).collect()
    _, [(n,)] = duck("SELECT count(DISTINCT id_clientes) FROM clientes", sf01)
    assert len(rows) == n and all(0.0 <= r["probabilidade"] <= 1.0 for r in rows)


def test_anomaly_scores_rank_negative_amounts_high(spark, sf01):
    scores = learned.sale_anomaly_scores(spark, sf01)
    rows = scores.collect()
    assert all(r["score"] >= 0 for r in rows)
    _, negative = duck("SELECT DISTINCT id_vendas FROM vendas WHERE valor_pago <= 0", sf01)
    ranked = [r["venda_id"] for r in sorted(rows, key=lambda r: -r["score"])]
    top = set(ranked[: max(1, len(ranked) // 20)])
    assert all(i in top for (i,) in negative)


def test_kmeans_reseeds_empty_segments(spark):
    # Made-up features: many customers on two points and a few elsewhere, so k-means can end with empty segments.
    rows = [(i, 0.0, 0.0, 0.0) for i in range(50)] + [(100 + i, 5.0, 5.0, 5.0) for i in range(50)] + \
           [(200, 1.0, 0.0, 0.0), (201, 0.0, 4.0, 1.0), (202, 3.0, 3.0, 0.0)]
    df = spark.createDataFrame(rows, "cliente_id bigint, f_frequencia double, f_valor double, f_recencia double")
    segments = {r["segmento"] for r in learning.kmeans_segments(df).collect()}
    assert segments == {0, 1, 2, 3, 4}


def _held_out_fact(spark, folder):
    from carlake.jobs.common import models

    m = models(spark, folder, "held_out")
    return m, m.store.write(m.fact(), "fct_vendas")


def test_propensity_ranks_next_year_buyers_first(spark, sf01):
    from pyspark.sql import functions as F

    m, fact = _held_out_fact(spark, sf01)
    scores = learning.repurchase_propensity(fact, m.raw("clientes"), as_of="2024-01-01")
    buyers = (fact.where((F.col("data_venda") >= "2024-01-01") & (F.col("data_venda") < "2025-01-01"))
              .select("cliente_id").distinct().withColumn("y", F.lit(1)))
    rows = scores.join(buyers, "cliente_id", "left").fillna({"y": 0}).collect()
    pos = [r["probabilidade"] for r in rows if r["y"] == 1]
    neg = sorted(r["probabilidade"] for r in rows if r["y"] == 0)
    import bisect

    auc = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p))
              for p in pos) / (len(pos) * len(neg))
    assert auc > 0.6


def test_forecast_beats_the_twelve_month_mean_on_a_held_out_quarter(spark, sf01):
    from pyspark.sql import functions as F

    m, fact = _held_out_fact(spark, sf01)
    monthly = analytics_plans.revenue_by_dealership_month(fact, m.dim("dim_concessionarias"))
    history = monthly.where(F.col("mes_venda") < "2024-10-01")
    forecast = learning.revenue_forecast(history)
    actual = monthly.where(F.col("mes_venda") >= "2024-10-01").select(
        "concessionaria_id", "mes_venda", F.col("faturamento").cast("double").alias("real"))
    naive = history.where(F.col("mes_venda") >= "2023-10-01").groupBy("concessionaria_id").agg(
        (F.sum("faturamento").cast("double") / 12).alias("media"))
    r = forecast.join(actual, ["concessionaria_id", "mes_venda"]).join(naive, "concessionaria_id").agg(
        F.avg(F.abs(F.col("faturamento_previsto") - F.col("real"))).alias("model"),
        F.avg(F.abs(F.col("media") - F.col("real"))).alias("naive")).first()
    assert r["model"] < r["naive"]


def test_anomaly_scores_put_planted_anomalies_first(spark):
    import datetime as dt
    import random

    from carlake.plans.warehouse import Models
    from carlake.sources.tables import ParquetSource
    from tests import golden

    # Made-up ordinary sales (paid about 96% of list price, entered within hours, at the
    # seller's own dealership), plus three planted anomalies.
    rng = random.Random(3)
    rows = []
    for i in range(1, 301):
        vehicle = rng.choice([1, 2])
        price = 100000.005 if vehicle == 1 else 80000
        seller = rng.choice([1, 2])
        sold = dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 300), hours=rng.randint(0, 12))
        paid = f"{price * rng.uniform(0.93, 0.99):.3f}"
        rows.append(golden.sale(i, vehicle, seller, seller, 1, paid, sold, sold + dt.timedelta(hours=rng.randint(1, 8))))
    sold = dt.datetime(2024, 6, 1)
    rows.append(golden.sale(901, 2, 2, 2, 2, "800000.000", sold, sold + dt.timedelta(hours=3)))
    rows.append(golden.sale(902, 2, 2, 2, 2, "77000.000", sold, sold + dt.timedelta(days=300)))
    rows.append(golden.sale(903, 2, 1, 2, 2, "77000.000", sold, sold + dt.timedelta(hours=3)))
    folder = golden.write_tables(spark, rows)
    m = Models(ParquetSource(spark, folder))
    scores = learning.sale_anomaly_scores(m.full_fact(), m.dim("dim_veiculos"), m.dim("dim_vendedores"))
    ranked = [r["venda_id"] for r in scores.orderBy(F.col("score").desc()).collect()]
    assert set(ranked[:3]) == {901, 902, 903}
