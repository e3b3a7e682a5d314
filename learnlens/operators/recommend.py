"""Peer skill recommendation: the next skills of each learner's most similar peers.

Similarity is the cosine of the raw skill vectors. The exact ranking never
compares all pairs of learners:

* Learners with identical vectors rank identically against everyone and
  break ties by index, so at most the four smallest indices of an identical
  group can enter any top four. Vectors are deduplicated first, keeping those
  four members, and each distinct vector is ranked once.
* Unit vectors are bucketed into a 5-D grid of cell size h. A vector is
  compared only with vectors in its own cell and the nearer neighbour in each
  dimension, 2^5 cells that hold every vector within distance r = h/2 of it. If
  its fourth-best cosine exceeds 1 - r^2/2 (the largest cosine any vector
  further away can have), its top four is final; otherwise it moves on to a grid
  with larger cells. The last grid compares what is left with every vector, so
  every vector is resolved exactly.
* Vectors sent to several cells are many more than the optimizer estimates, so
  the joins name their method and never send a side to all tasks.
* All-zero vectors have cosine 0 with everyone, themselves included; only the
  four with the smallest indices can ever be ranked, so they are a fixed list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlens.session import cut_lineage

SKILLS = ["python", "ml", "dl", "score", "time_spent"]
ID = "student_index"
# Cell size from which on a vector is compared with all others.
GLOBAL_CELL = 3.0
# The first grid's cells hold about this many vectors' worth of neighbours.
TARGET_NEIGHBOURS = 8
FIRST_CELL_SCALE = 0.12
LADDER = 2.0
TOP = 4
ROUND_DIGITS = 12
MARGIN = 1e-9
# An approximate search accepts neighbours up to this many times the distance that its cells cover.
APPROX_REACH = 1.5
OUTPUT = ["student_index", "rank", "other_index", "skill", "confidence"]


def kept_learners(profiles: DataFrame) -> DataFrame:
    """Profiles with no null (or NaN) in any column, next_skill included."""
    return profiles.na.drop(how="any")


def _norm(prefix: str = "") -> F.Column:
    return F.sqrt(sum((F.col(f"{prefix}{s}") * F.col(f"{prefix}{s}") for s in SKILLS),
                      F.lit(0.0)))


def _cosine(a: str, b: str) -> F.Column:
    """dot / (|a| |b|) of the raw vectors in columns ``{a}{skill}`` and ``{b}{skill}``."""
    dot = sum((F.col(f"{a}{s}") * F.col(f"{b}{s}") for s in SKILLS), F.lit(0.0))
    na, nb = _norm(a), _norm(b)
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot / (na * nb))


def learner_similarity(profiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cosine of requested (student_index, other_index) pairs of kept learners."""
    kept = kept_learners(profiles)
    a = kept.select(F.col(ID).alias("student_index"), *[F.col(s).alias(f"a_{s}") for s in SKILLS])
    b = kept.select(F.col(ID).alias("other_index"), *[F.col(s).alias(f"b_{s}") for s in SKILLS])
    joined = pairs.join(a, "student_index").join(b, "other_index")
    return joined.select("student_index", "other_index", _cosine("a_", "b_").alias("cosine"))


def _with_units(vectors: DataFrame) -> DataFrame:
    return vectors.select("*", *[(F.col(s) / _norm()).alias(f"u_{s}") for s in SKILLS])


def _groups(kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct non-zero vectors (with unit vectors and the smallest index) and up to four members of each."""
    nonzero = kept.where(_norm() > 0)
    # Four smallest indices per identical vector; row_number <= 4 is planned as
    # a group limit per task before the shuffle, so a huge group sends 4 rows.
    members = (nonzero.withColumn("_r", F.row_number().over(
        Window.partitionBy(*SKILLS).orderBy(ID))).where(F.col("_r") <= TOP)
        .select(*SKILLS, F.col(ID).alias("other_index"), F.col("next_skill").alias("skill")))
    return _with_units(nonzero.groupBy(*SKILLS).agg(F.min(ID).alias("_first"))), members


def _zero_list(spark: SparkSession, kept: DataFrame) -> list[tuple[int, str]]:
    """The four smallest indices among all-zero vectors, with their skills."""
    zero = kept.where(_norm() == 0).orderBy(ID).limit(TOP).select(ID, "next_skill")
    return [(int(r[0]), r[1]) for r in zero.collect()]


def _neighbour_pairs(queries: DataFrame, points: DataFrame, h: float) -> DataFrame:
    """(query vector, point vector, cosine) for points in the 2^5 cells nearest to each query."""
    at = [F.col(f"u_{s}") / F.lit(h) for s in SKILLS]
    cells = [f"_c{i}" for i in range(len(SKILLS))]
    side = [F.when(x - F.floor(x) < 0.5, -1).otherwise(1) for x in at]
    q = queries.select(*[F.col(s).alias(f"q_{s}") for s in SKILLS], *[F.floor(x).cast("int").alias(c) for x, c in zip(at, cells)],
                       *[x.alias(f"_s{i}") for i, x in enumerate(side)], F.explode(F.sequence(F.lit(0), F.lit(2 ** len(SKILLS) - 1))).alias("_k"))
    q = q.select(*[f"q_{s}" for s in SKILLS], *[F.expr(f"_c{i} + _s{i} * (shiftright(_k, {i}) & 1)").alias(c) for i, c in enumerate(cells)])
    p = points.select(*[F.col(s).alias(f"p_{s}") for s in SKILLS], "_first", *[F.floor(x).cast("int").alias(c) for x, c in zip(at, cells)])
    return _scored(q.join(p.hint("shuffle_hash"), cells))


def _scored(pairs: DataFrame) -> DataFrame:
    return pairs.select(*[f"q_{s}" for s in SKILLS], *[f"p_{s}" for s in SKILLS], "_first", _cosine("q_", "p_").alias("_cos"))


def _residue_pairs(queries: DataFrame, points: DataFrame) -> DataFrame:
    """(query vector, point vector, cosine) of every point, for the last grid.

    At the last grid every vector shares one cell, so a join on cells would
    send the whole comparison to one task. Points are instead hashed into as
    many buckets as the session has shuffle partitions, and each remaining
    query visits every bucket, so the exact fallback runs on all tasks.
    """
    spark = queries.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    q = queries.select(*[F.col(s).alias(f"q_{s}") for s in SKILLS],
                       F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("_b"))
    p = points.select(*[F.col(s).alias(f"p_{s}") for s in SKILLS], "_first",
                      F.pmod(F.xxhash64(*SKILLS), F.lit(buckets)).cast("int").alias("_b"))
    return _scored(q.join(p.hint("shuffle_hash"), "_b"))


def _ranked_candidates(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The best four members of the candidate vectors, with the query's cosine and rank."""
    query = Window.partitionBy(*[f"q_{s}" for s in SKILLS])
    cosine = F.round("_cos", ROUND_DIGITS).desc()
    # Four vectors whose smallest indices come first keep all members of any other vector out.
    best = pairs.withColumn("_rank", F.row_number().over(query.orderBy(cosine, "_first"))).where(F.col("_rank") <= TOP)
    m = members.select(*[F.col(s).alias(f"p_{s}") for s in SKILLS], "other_index", "skill")
    cands = best.join(m.hint("merge"), [f"p_{s}" for s in SKILLS]).select(
        *[f"q_{s}" for s in SKILLS], "other_index", "skill", "_cos")
    return cands.withColumn("_rank", F.row_number().over(query.orderBy(cosine, "other_index"))).where(F.col("_rank") <= TOP)


def vector_top4(kept: DataFrame, zeros: list[tuple[int, str]], exact: bool,
                cell_sizes: list[float] | None = None) -> DataFrame:
    """Top four (other_index, skill, cosine) per distinct non-zero vector.

    ``exact`` resolves a vector only when no vector outside its neighbourhood
    can reach its top four; otherwise a vector is resolved when its four
    candidates are about as near as its cells reach.
    """
    groups, members = _groups(kept)
    if not cell_sizes:
        cell_sizes = default_cell_sizes(groups.count())
    qcols = [f"q_{s}" for s in SKILLS]
    query = Window.partitionBy(*qcols)
    pending = groups
    parts = []
    for h in cell_sizes:
        # Each level is materialised in the checkpoint folder, so later levels
        # read it instead of recomputing the earlier grids.
        last = h >= GLOBAL_CELL or h == cell_sizes[-1]
        pairs = (_residue_pairs(pending, groups) if h >= GLOBAL_CELL
                 else _neighbour_pairs(pending, groups, h))
        if not last:
            # Only four vectors within reach settle a query, so no others need ranking here.
            reach = h / 2.0 * (1.0 if exact else APPROX_REACH)
            pairs = pairs.where(F.col("_cos") > F.lit(1.0 - reach * reach / 2.0 + MARGIN))
        done = F.lit(last) | (F.count("*").over(query) >= TOP)
        top = cut_lineage(_ranked_candidates(pairs, members).withColumn("_done", done))
        parts.append(top.where("_done"))
        # A vector always finds itself, so those that go on are among the rows found.
        left = top.where("NOT _done AND _rank = 1").select(*[F.col(f"q_{s}").alias(s) for s in SKILLS])
        if last or left.isEmpty():
            break
        pending = _with_units(left)
    top = parts[0]
    for part in parts[1:]:
        top = top.unionByName(part)
    if zeros:
        # The zero vectors (cosine 0) join each vector's candidate list; the
        # list holds at most four fixed entries, so it is a literal.
        lit_zeros = F.array(*[F.struct(F.lit(i).cast("long").alias("other_index"),
                                       F.lit(sk).alias("skill"), F.lit(0.0).alias("_cos"))
                              for i, sk in zeros])
        extra = top.select(*qcols).distinct().select(*qcols, F.inline(lit_zeros))
        merged = top.select(*qcols, "other_index", "skill", "_cos").unionByName(extra)
        rank = F.row_number().over(Window.partitionBy(*qcols).orderBy(
            F.round("_cos", ROUND_DIGITS).desc(), F.col("other_index")))
        top = merged.withColumn("_rank", rank).where(F.col("_rank") <= TOP)
    return top.select(*qcols, "_rank", "other_index", "skill", "_cos")


def default_cell_sizes(n_vectors: int) -> list[float]:
    """Grid sizes from fine to global, the first scaled to the number of vectors.

    Distances to the k-th nearest of n vectors on the 4-dimensional unit
    sphere shrink like (k / n)^(1/4), so the first cell size follows that law
    (with a small constant, since real profiles fill only part of the sphere);
    each next grid is LADDER times coarser, and the last one is global.
    """
    size = min(1.0, max(0.001, FIRST_CELL_SCALE * (TARGET_NEIGHBOURS / max(n_vectors, 1)) ** 0.25))
    sizes = []
    while size < 1.0:
        sizes.append(size)
        size *= LADDER
    return sizes + [GLOBAL_CELL]


def _output(rows: DataFrame) -> DataFrame:
    return rows.select(F.col(ID).alias("student_index"), F.col("rank").cast("int").alias("rank"),
                       "other_index", "skill",
                       F.round(F.lit(100.0) * F.col("_cos"), 2).alias("confidence"))


def recommend_skills(profiles: DataFrame, cell_sizes: list[float] | None = None) -> DataFrame:
    """Ranks 2-4 of each kept learner's ranking of all kept learners (itself included)."""
    spark = profiles.sparkSession
    kept = kept_learners(profiles).select(ID, *SKILLS, "next_skill")
    zeros = _zero_list(spark, kept)
    top = vector_top4(kept, zeros, exact=True, cell_sizes=cell_sizes)
    learners = kept.where(_norm() > 0).select(ID, *[F.col(s).alias(f"q_{s}") for s in SKILLS])
    nonzero = (learners.join(top.hint("merge"), [f"q_{s}" for s in SKILLS])
               .where(F.col("_rank") >= 2).withColumn("rank", F.col("_rank") - 1))
    # A zero vector ranks everyone at cosine 0, so by index: ranks 2-4 are the
    # 2nd to 4th smallest indices of all kept learners.
    first = _first_learners(kept)
    later = F.array(*[F.struct(F.lit(i).cast("long").alias("other_index"), F.lit(sk).alias("skill"),
                               F.lit(r - 1).alias("rank"), F.lit(0.0).alias("_cos"))
                      for r, (i, sk) in enumerate(first, start=1) if r >= 2])
    zero_rows = kept.where(_norm() == 0).select(ID, F.inline(later))
    return _output(nonzero).unionByName(_output(zero_rows))


def _first_learners(kept: DataFrame) -> list[tuple[int, str]]:
    """The four smallest indices of all kept learners, with their skills (a bounded list)."""
    rows = kept.orderBy(ID).limit(TOP).select(ID, "next_skill").collect()
    return [(int(r[0]), r[1]) for r in rows]


def approx_recommend_skills(profiles: DataFrame,
                            cell_sizes: list[float] | None = None) -> DataFrame:
    """Three most similar other learners per kept learner, from nearby grid cells only.

    A vector stops at the first grid where it has four near candidates, so the
    neighbour set may miss a true neighbour just outside its cells; every
    returned confidence is the exact cosine of its pair.
    """
    spark = profiles.sparkSession
    kept = kept_learners(profiles).select(ID, *SKILLS, "next_skill")
    zeros = _zero_list(spark, kept)
    top = vector_top4(kept, zeros, exact=False, cell_sizes=cell_sizes)
    learners = kept.where(_norm() > 0).select(ID, *[F.col(s).alias(f"q_{s}") for s in SKILLS])
    joined = (learners.join(top.hint("merge"), [f"q_{s}" for s in SKILLS])
              .where(F.col("other_index") != F.col(ID)))
    rank = F.row_number().over(Window.partitionBy(ID).orderBy(F.col("_rank")))
    nonzero = joined.withColumn("rank", rank).where(F.col("rank") <= 3)
    first = F.array(*[F.struct(F.lit(i).cast("long").alias("other_index"),
                               F.lit(sk).alias("skill")) for i, sk in _first_learners(kept)])
    zero_rows = (kept.where(_norm() == 0).select(ID, F.inline(first))
                 .where(F.col("other_index") != F.col(ID))
                 .withColumn("rank", F.row_number().over(
                     Window.partitionBy(ID).orderBy("other_index")))
                 .where(F.col("rank") <= 3).withColumn("_cos", F.lit(0.0)))
    return _output(nonzero).unionByName(_output(zero_rows))
