"""Identity components against a union-find over the same keys."""

from motorlake.operators import identity as I
from motorlake.sources.tables import read_table


def test_components_match_union_find(spark, odd_dir):
    q = read_table(spark, odd_dir, "quotes")
    got = {r["job_number"]: (r["person_id"], r["group_size"]) for r in I.prospect_identity_graph(q).collect()}
    parent = {j: j for j in got}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for r in I.identity_edges(q).collect():
        if r["key"] in first:
            a, b = find(r["job_number"]), find(first[r["key"]])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[r["key"]] = r["job_number"]
    groups = {}
    for j in got:
        groups.setdefault(find(j), []).append(j)
    for members in groups.values():
        for j in members:
            assert got[j] == (min(members), len(members))


def test_long_chain_is_one_person(spark, odd_dir):
    q = read_table(spark, odd_dir, "quotes").limit(1)
    row = q.first().asDict(recursive=True)
    # Made up: quote k shares its account with the one before and its e-mail with the one after.
    chain = [row | {"job_number": f"J{k * 37 % 401:03}", "account_id": f"acc{k // 2}", "ph_email": f"p{(k + 1) // 2}@x.example",
                    "ph_first_name": f"n{k}", "md_birthdate": None, "postcode": str(k)} for k in range(401)]
    got = I.prospect_identity_graph(spark.createDataFrame(chain, q.schema)).collect()
    assert {(r["person_id"], r["group_size"]) for r in got} == {("J000", 401)}
