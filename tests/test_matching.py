from carteira import schemas
from carteira.operators.groups import linked_groups
from carteira.plans import matching


def test_holders_match_by_name_within_state_and_segment(spark):
    # Made-up registrations for the test.
    rows = [
        (5, "José  da Silva Moraes", "SP", "PF"), (3, "JOSE DA SILVA MORAES ", "sp ", "PF"), (9, "José da Silva Morais", "SP", "PF"), (8, "José da Silva Morai", "SP", "PF"),
        (4, "José da Silva Moraes", "RJ", "PF"), (6, "José da Silva Moraes", "SP", "PJ"), (7, "José da Silva Moraes", "SP", None),
        (1, "Padaria Sol Ltda.", "SP", "PJ"), (2, "PADARIA SOL LTDA", "SP", "PJ"), (10, "Ana Lima", "SP", "PF"), (11, "Ana Lina", "SP", "PF"), (12, "...", "SP", "PF"), (13, "", "SP", "PF"),
    ]
    holders = spark.createDataFrame([(i, n, s, g, None, None) for i, n, s, g in rows], schemas.POLICYHOLDERS)
    found = {r.customer_id: (r.group_id, r.group_size, r.same_name) for r in matching.policyholder_matches(holders).collect()}
    assert found == {**{i: (3, 4, False) for i in (3, 5, 8, 9)}, 1: (1, 2, True), 2: (1, 2, True)}
    assert matching.policyholder_matches(holders.where("customer_id < 0")).count() == 0


def test_near_names_link_all_that_are_one_letter_apart(spark):
    names = ["abcdefghijklm", "abcdefghijklmn", "bcdefghijklm", "abcdefghijkxm", "abxdefghijklm", "aabcdefghijklm", "abcdefghijklmnop", "aaaaaaaaaaaaa", "aaaaaaaaaaaa", "aaaaaaaaaaaaaaa"]
    links = matching.near_names(spark.createDataFrame([("b", n) for n in names], "block string, name string"))
    groups = {r.node.name: r.group.name for r in linked_groups(links).collect()}
    assert groups == {**{n: "aabcdefghijklm" for n in names[:6]}, names[7]: names[8], names[8]: names[8]}


def test_chains_become_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (7, 7)], "a long, b long")
    groups = {r.node: r.group for r in linked_groups(links).collect()}
    assert groups == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}
