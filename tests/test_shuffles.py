"""What the jobs on the line tables send through their shuffles."""

from decimal import Decimal

from ledgerlift.plans import invoices, moves

LINES = "invoice bigint, quantity double, unit_price decimal(18,4), taxes array<bigint>"
REGISTRY = "model string, db_id bigint, fs_values string"


def shuffles(df):
    """Per shuffle of the plan: how rows are dealt out, and the type of each column."""
    nodes, found = [df._jdf.queryExecution().executedPlan()], []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
            continue
        if node.nodeName() == "Exchange":
            columns = node.output()
            types = [columns.apply(i).dataType().simpleString() for i in range(columns.size())]
            found.append((node.outputPartitioning().toString(), types))
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found


def totals(spark, lines):
    registry = [("account.tax", 1, '[["rate", "0.21"]]'), ("account.tax", 2, '[["rate", "0.105"]]'),
                ("account.tax", 3, '[["name", "exempt"]]')]
    return invoices.computed_totals(spark.createDataFrame(lines, LINES),
                                    spark.createDataFrame(registry, REGISTRY))


def test_line_sums_are_shuffled_as_whole_cents(spark):
    plan = shuffles(totals(spark, [(1, 1.0, Decimal("10.0050"), [1])]))
    per_tax = [types for dealt, types in plan if dealt.count("#") > 1]
    assert per_tax == [["bigint", "bigint", "bigint"]]


def test_invoice_sums_are_shuffled_as_whole_cents(spark):
    plan = shuffles(totals(spark, [(1, 1.0, Decimal("10.0050"), [1])]))
    per_invoice = [types for dealt, types in plan if dealt.startswith("hashpartitioning(invoice") and dealt.count("#") == 1]
    assert per_invoice == [["bigint", "bigint", "bigint"]]


def test_totals_of_odd_lines(spark):
    price = Decimal("10.0050")
    lines = [
        (1, 1.0, price, [1, 1, None]), (1, 1.0, price, [1, 2]), (1, -3.0, price, []),
        (2, 1.0, None, [1]), (2, None, price, [2]),
        (3, 2.0, price, [3, 99]),
        (4, 1.0, price, None),
        (5, 1.0, price, None), (5, 1.0, Decimal("0.1000"), [2]),
        (None, 1.0, price, [1]), (None, 1.0, price, [1]),
    ]
    got = {r["invoice"]: tuple(str(x) for x in r[1:]) for r in totals(spark, lines).collect()}
    assert got == {
        1: ("-10.00", "5.25", "-4.75"),  # 10.01 twice less 30.02; 21 % of 20.02 and 10.5 % of 10.01
        2: ("0.00", "0.00", "0.00"),
        3: ("20.01", "0.00", "20.01"),
        5: ("0.10", "0.01", "0.11"),  # a line whose tax list is missing counts nowhere
        None: ("20.02", "4.20", "24.22"),
    }


MOVE_LINES = "line_id bigint, move bigint, company bigint, debit decimal(18,2), credit decimal(18,2)"


def move_lines(spark, folder, rows):
    rows = [(*r[:3], *(None if x is None else Decimal(x) for x in r[3:])) for r in rows]
    spark.createDataFrame(rows, MOVE_LINES).write.parquet(f"{folder}/move_lines.parquet")
    return str(folder)


def test_lines_of_a_move_are_dealt_out_together_before_they_are_summed(spark, tmp_path):
    df = moves.unbalanced_moves(spark, move_lines(spark, tmp_path, [(1, 1, 1, "1.00", "0.00")]))
    dealt = [how.split("#")[0] for how, _ in shuffles(df)]
    assert dealt == ["hashpartitioning(move", "rangepartitioning(move"]


def test_unbalanced_moves_of_odd_lines(spark, tmp_path):
    rows = [
        (1, 1, 1, "5.00", "0.00"), (2, 1, 1, "0.00", "5.00"), (2, 1, 1, "0.00", "5.00"),
        (3, 2, 1, "5.00", "0.00"), (3, 2, 1, "5.00", "0.00"), (4, 2, 2, "0.00", "1.00"),
        (5, 3, 2, "1.00", "0.00"), (5, 3, 1, "1.00", "0.00"),
        (6, 4, 1, "1.00", "0.00"), (None, 4, 9, "1.00", "0.00"), (None, 4, 9, "1.00", "0.00"),
        (7, None, 1, "2.00", "0.00"), (7, None, 1, "2.00", "0.00"), (8, None, None, "2.00", None),
        (9, 5, 1, None, "1.00"),
    ] + [(100 + i, 6, 3, "0.01", "0.00") for i in range(2000)] * 2
    got = {r["move"]: (r["company"], r["n_lines"], str(r["total_debit"]), str(r["total_credit"]), str(r["difference"]))
           for r in moves.unbalanced_moves(spark, move_lines(spark, tmp_path, rows)).collect()}
    assert got == {
        2: (1, 2, "5.00", "1.00", "4.00"),
        3: (1, 2, "2.00", "0.00", "2.00"),  # one line id with two versions: both count
        4: (9, 2, "2.00", "0.00", "2.00"),  # a missing line id comes before all others
        6: (3, 2000, "20.00", "0.00", "20.00"),
        None: (1, 2, "4.00", "0.00", "4.00"),
    }
