"""Transactions over forks. The blocks are made up for the test."""

from ledgerflow.operators.settlement import settled_transactions


def test_transactions_settle_in_the_longest_branch(spark):
    blocks = [("a", "", 1, ["t1"]),
              ("b", "a", 2, ["t2", "t3"]), ("c", "b", 3, ["t4"]), ("d", "c", 4, []),      # outgrows its sibling
              ("x", "a", 2, ["t2", "t5"]), ("y", "x", 3, ["t6", None]),                  # left behind, with what follows it
              ("e", "d", 5, ["t7", "t8"]), ("f", "d", 5, ["t7"]),                       # still undecided
              ("z", "a", 9, ["t9"])]                                                    # not a child: its height is off
    table = spark.createDataFrame([(*b, "m") for b in blocks + blocks[:4]],
                                  "hash string, parentHash string, number bigint, transactions array<string>, miner string")
    found = {r.tx_hash: (r.hash, r.number, r.confirmations) for r in settled_transactions(table).collect()}
    assert found == {"t1": ("a", 1, 9), "t2": ("b", 2, 8), "t3": ("b", 2, 8), "t4": ("c", 3, 7), "t5": (None, None, 0),
                     "t6": (None, None, 0), "t7": (None, None, 0), "t8": ("e", 5, 5), "t9": ("z", 9, 1)}
