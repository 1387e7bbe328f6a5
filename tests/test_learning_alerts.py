from datetime import datetime

from hiremart.plans import skills
from hiremart.sources.tables import load_star
from hiremart.streaming import jobs


def greedy(needs: dict, k: int) -> list[tuple]:
    """The same path by trying every skill at every step."""
    known, path = set(), []
    names = {s for n in needs.values() for s in n}
    while len(path) < k and names - known:
        done = sum(n <= known for n in needs.values())
        gain = {s: sum(n <= known | {s} for n in needs.values()) - done for s in names - known}
        best = min(gain, key=lambda s: (-gain[s], -sum(s in n for n in needs.values()), s))
        known.add(best)
        path.append((len(path) + 1, best, gain[best], done + gain[best]))
    return path


def test_path_equals_trying_every_skill(spark, odd):
    rows = skills.skill_rows(load_star(spark, odd), "Data Engineer").select("job_id", "skills")
    needs: dict = {}
    for job, skill in rows.collect():
        needs.setdefault(job, set()).add(skill)
    assert [tuple(r) for r in skills.skill_learning_path(spark, odd).collect()] == greedy(needs, 10)


def test_path_ends_when_every_skill_is_learned(spark):
    rows = [(1, "b"), (1, "b"), (2, "b"), (2, "a"), (3, "a"), (4, "c"), (4, "b"), (4, "a")]
    out = skills.learning_path(spark.createDataFrame(rows, "job_id long, skills string"), 9).collect()
    assert [tuple(r) for r in out] == [(1, "a", 1, 1), (2, "b", 2, 3), (3, "c", 1, 4)]


def test_each_new_priority_posting_alerts_once(spark, tmp_path):
    at = datetime(2024, 1, 1)
    columns = "job_id long, job_title_short string, extracted_at timestamp_ntz"
    fact = spark.createDataFrame([(1,)], "job_id long")
    roles = spark.createDataFrame([("A", 3), ("A", 2), ("A", None), ("B", None)], "role_name string, priority_lvl int")
    first = [(1, "A", at), (2, "A", at), (2, "A", at), (3, "C", at), (4, None, at), (None, "A", at)]
    later = [(2, "B", at), (3, "B", at), (2, "C", at)]

    def run(rows):
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        stream = spark.readStream.schema(columns).parquet(f"{tmp_path}/feed")
        return sorted((r["job_id"], r["role_name"], r["priority_lvl"]) for r in jobs.alert_stream(stream, fact, roles, str(tmp_path)).collect())

    assert run(first) == [(2, "A", 2)]
    assert run(later) == [(2, "A", 2), (3, "B", None)]


def test_alerts_cover_all_new_postings_of_priority_roles(spark, odd):
    updates, fact, roles = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("posting_updates", "job_postings_fact", "priority_roles"))
    wanted = updates.join(roles, updates.job_title_short == roles.role_name).join(fact, "job_id", "left_anti")
    out = jobs.stream_priority_alerts(spark, odd)
    assert sorted(r[0] for r in out.select("job_id").collect()) == sorted(r[0] for r in wanted.select("job_id").distinct().collect())
