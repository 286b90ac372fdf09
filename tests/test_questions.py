from larder.operators import questions


def test_routing_presets_and_substrings(spark):
    qs = spark.createDataFrame([
        (1, "t", None, "Which products risk a stock out in the next 7 days"),
        (2, "t", None, "Where do we hold excess stock across Europe"),
        (3, "t", None, "Which products have the lowest coverage"),
        (4, "t", None, "What did the duke order"),
        (5, "t", None, None),
        (6, "t", None, "  WHICH COUNTRY HAS THE MOST CRITICAL POSITIONS  "),
    ], "question_id long, tenant_id string, scope string, question string")
    got = {}
    for r in questions.route_questions(qs).collect():
        got.setdefault(r.question_id, set()).add(r.dataset)
    assert got == {1: {"stock_risk"}, 2: {"overstocked", "regional"}, 3: {"inventory"}, 4: {"regional"},
                   5: {"inventory"}, 6: {"stock_risk", "regional"}}


def test_evidence_fallback_and_scope(spark):
    health = spark.createDataFrame([
        ("t", "P", "W1", "Europe", "Germany", "HEALTHY", 30.0),
        ("t", "P", "W2", "europe", "france", "CRITICAL", 3.0),
        ("t", "Q", "W3", "asia", "japan", "HEALTHY", 30.0),
    ], "tenant_id string, product_sku string, warehouse_code string, _region string, _country string, "
       "stock_status string, coverage_days double")
    summary = health.select("tenant_id", "_region", "_country", "product_sku")
    routed = questions.route_questions(spark.createDataFrame([
        (1, "t", None, "critical"), (2, "t", "europe/germany", "critical"), (3, "t", "europe", "surplus"),
        (4, "t", "americas/france", "critical")],
        "question_id long, tenant_id string, scope string, question string"))
    ev = {r.question_id: (r.evidence_table, r.evidence_rows, r.fell_back) for r in
          questions.question_evidence(routed, questions.evidence_cells(health, summary)).collect()}
    assert ev == {1: ("stock_risk", 1, False), 2: ("inventory_health", 1, True), 3: ("inventory_health", 2, True),
                  4: ("inventory_health", 0, True)}
