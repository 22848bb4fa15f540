"""DuckDB SQL fragments for the reference SQL that tests compare jobs with.

Sums are left folds in element order (``list_reduce``), the same order the
jobs use, so scores agree bit for bit and ties break the same way.
"""

from __future__ import annotations

DIM = 70


def sumsq(a: str) -> str:
    return f"list_reduce(list_transform({a}, lambda x: x::DOUBLE * x::DOUBLE), lambda s, t: s + t)"


def norm(a: str) -> str:
    return f"sqrt({sumsq(a)})"


def fdot(a: str, b: str) -> str:
    return (f"list_reduce(list_transform(list_zip({a}, {b}), lambda p: p[1]::DOUBLE * p[2]::DOUBLE), "
            f"lambda s, t: s + t)")


def cos(a: str, na: str, b: str, nb: str) -> str:
    return f"({fdot(a, b)} / ({na} * {nb}))"


def finite(a: str) -> str:
    return f"list_bool_and(list_transform({a}, lambda x: isfinite(x)))"


def valid(a: str, dim: int = DIM) -> str:
    return f"({a} IS NOT NULL AND len({a}) = {dim} AND {finite(a)} AND {sumsq(a)} > 0)"


def valid_rows(table: str = "vec_rows", col: str = "embedding") -> str:
    """``(vec_id, e, n)`` of valid stored rows."""
    return f"SELECT vec_id, {col} AS e, {norm(col)} AS n FROM {table} WHERE {valid(col)}"


def valid_queries() -> str:
    """``(query_id, top_k, e, n)`` of answerable queries."""
    return f"SELECT query_id, top_k, query AS e, {norm('query')} AS n FROM query_vecs WHERE top_k >= 1 AND {valid('query')}"


def centroids() -> str:
    """Matchable centroids ``(cell_id, e, n)``: codes / 255, zero centroids left out."""
    e = "list_transform(centroid, lambda x: x::DOUBLE / 255.0)"
    return f"SELECT cell_id, {e} AS e, {norm(e)} AS n FROM ivf_centroids WHERE {valid(e)}"


def codewords() -> str:
    return f"SELECT cell_id, code, codeword AS e, {norm('codeword')} AS n FROM ivf_codewords WHERE {valid('codeword')}"


def postings_ctes(rows_sql: str | None = None) -> str:
    """CTEs ``v``, ``cn``, ``cw``, ``cell`` and ``post`` (vec_id, cell_id, code; code may be NULL).

    ``rows_sql`` selects the ``(vec_id, e, n)`` rows to index; valid stored rows by default.
    """
    return f"""
v AS ({rows_sql or valid_rows()}),
cn AS ({centroids()}),
cw AS ({codewords()}),
asg AS (
  SELECT v.vec_id, cn.cell_id, {cos('v.e', 'v.n', 'cn.e', 'cn.n')} AS score,
         row_number() OVER (PARTITION BY v.vec_id ORDER BY {cos('v.e', 'v.n', 'cn.e', 'cn.n')} DESC, cn.cell_id) AS r
  FROM v, cn
),
cell AS (SELECT vec_id, cell_id, score FROM asg WHERE r = 1),
enc AS (
  SELECT cell.vec_id, cell.cell_id, cw.code, {cos('v.e', 'v.n', 'cw.e', 'cw.n')} AS code_score,
         row_number() OVER (PARTITION BY cell.vec_id ORDER BY {cos('v.e', 'v.n', 'cw.e', 'cw.n')} DESC, cw.code) AS r
  FROM cell JOIN v USING (vec_id) JOIN cw USING (cell_id)
),
post AS (
  SELECT cell.vec_id, cell.cell_id, enc.code, enc.code_score
  FROM cell LEFT JOIN (SELECT * FROM enc WHERE r = 1) enc USING (vec_id)
)"""


def probes_ctes(queries_sql: str | None = None, n_probe_sql: str | None = None) -> str:
    """CTEs ``q`` (with n_probe) and ``probes`` (query_id, probe_rank, cell_id, score); needs ``v``, ``cn``.

    ``queries_sql`` selects ``(query_id, top_k, e, n)``; answerable stored queries by default.
    ``n_probe_sql`` overrides the default probe count expression.
    """
    npe = n_probe_sql or "least(nl.nl, greatest(5, q0.top_k * CASE WHEN nv.nv <= 1000000 THEN 10 ELSE 7 END))"
    return f"""
nv AS (SELECT count(*) AS nv FROM v),
nl AS (SELECT count(*) AS nl FROM ivf_centroids),
q AS (
  SELECT q0.*, {npe} AS n_probe
  FROM ({queries_sql or valid_queries()}) q0, nv, nl
),
pr AS (
  SELECT q.query_id, cn.cell_id, {cos('q.e', 'q.n', 'cn.e', 'cn.n')} AS score,
         row_number() OVER (PARTITION BY q.query_id ORDER BY {cos('q.e', 'q.n', 'cn.e', 'cn.n')} DESC, cn.cell_id) AS probe_rank
  FROM q, cn
),
probes AS (SELECT pr.* FROM pr JOIN q USING (query_id) WHERE pr.probe_rank <= q.n_probe)"""


def ann_ctes(only: str = "") -> str:
    """CTE ``ann`` (query_id, rank, vec_id, score) of approximate search; needs the CTEs above.

    ``only`` may join further tables that limit the rows of each query.
    """
    return f"""
sc AS (
  SELECT probes.query_id, post.cell_id, post.vec_id, {cos('q.e', 'q.n', 'cw.e', 'cw.n')} AS approx_score
  FROM probes JOIN post USING (cell_id) JOIN cw USING (cell_id, code) JOIN q USING (query_id) {only}
),
sl AS (
  SELECT sc.*, row_number() OVER (PARTITION BY query_id, cell_id ORDER BY approx_score DESC, vec_id) AS pos
  FROM sc
),
cand AS (
  SELECT sl.query_id, q.top_k, sl.vec_id, {cos('q.e', 'q.n', 'v.e', 'v.n')} AS score
  FROM sl JOIN q USING (query_id) JOIN v USING (vec_id) WHERE sl.pos <= 20 * q.top_k
),
annr AS (SELECT cand.*, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM cand),
ann AS (SELECT query_id, rank, vec_id, score FROM annr WHERE rank <= top_k)"""


def exact_ctes(qtable: str = "q") -> str:
    """CTE ``ex`` (query_id, rank, vec_id, score) of exact search over ``v``."""
    return f"""
exs AS (
  SELECT {qtable}.query_id, {qtable}.top_k, v.vec_id, {cos(qtable + '.e', qtable + '.n', 'v.e', 'v.n')} AS score
  FROM {qtable}, v
),
exr AS (SELECT exs.*, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM exs),
ex AS (SELECT query_id, rank, vec_id, score FROM exr WHERE rank <= top_k)"""


def sqdist(a: str, b: str) -> str:
    return (f"list_reduce(list_transform(list_zip({a}, {b}), lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) * "
            f"(p[1]::DOUBLE - p[2]::DOUBLE)), lambda s, t: s + t)")


def first_query() -> str:
    """The first answerable stored query (lowest query_id) as query 0 with k = 5: ``(query_id, top_k, e, n)``."""
    first = f"SELECT * FROM ({valid_queries()}) ORDER BY query_id, e LIMIT 1"
    return f"SELECT 0::BIGINT AS query_id, 5 AS top_k, e, n FROM ({first})"


def both_ctes() -> str:
    """CTEs ``ann`` and ``ex`` over the answerable stored queries (plus the postings and probe CTEs)."""
    return f"""{postings_ctes()},
{probes_ctes()},
{ann_ctes()},
{exact_ctes()}"""
