"""Enrolments, groups and role checks.

Memberships of people in communities become enrolments in the courses of
that community (diary and path courses) with a target role.  Path courses
also enrol the holders of community roles assigned to the path.  Editions
and 'Formazione permanente' memberships become course groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trasloco.functions.text import first_digit_run, remove_all_ws
from trasloco.operators.numbering import row_index, with_blocks
from trasloco.operators.outbox import outbox
from trasloco.plans.catalogue import COURSE_CATALOGUE_SQL as _COURSES_SQL
from trasloco.plans.catalogue import courses_of
from trasloco.plans.users import USER_ACCOUNTS_SQL as _ACCOUNTS_SQL
from trasloco.plans.users import account_keys
from trasloco.sources.tables import Source

BLOCKED_ROLE = -3
GROUP_ROLE_MIN = 34
PERMANENT = "Formazione permanente"
PERMANENT_GROUP_SUFFIX = "123456"
EDITION = "edizione"
SUSPENDED_UNTIL = 1588485600
COURSE = ["IdCommunity", "Id_Path"]

# The members of a community are dealt over this many groups before they meet its courses.
MEMBER_GROUPS = 32
# Members are put in order once per community and kept in lists of this length.
LIST_LENGTH = 250

# Source role id -> target role id; any other source role maps to 5.
ROLE_MAP = {-4: 6, -3: 7, -2: 2, 1: 1, 4: 6, 8: 4, 29: 3, 15: 5, 44: 5, 10: 10, 16: 11, 17: 12, 18: 13}
DEFAULT_ROLE = 5


def target_role(c: Column) -> Column:
    """Target role id of a source role id (a literal map, default 5)."""
    m = F.create_map(*[x for k, v in ROLE_MAP.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, c), F.lit(DEFAULT_ROLE)).cast("int")


def enrolment_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Memberships to migrate, without blocked members, flagged when the role is a group or edition."""
    r = Source(spark, source_dir).ruolo_persona_comunita
    return r.where(F.col("RLPC_TPRL_id") != BLOCKED_ROLE).select(
        "RLPC_CMNT_id", "RLPC_PRSN_id", "RLPC_TPRL_id", "RLPC_responsabile", "RLPC_attivato", "RLPC_abilitato",
        (F.col("RLPC_TPRL_id") >= GROUP_ROLE_MIN).alias("is_group"))


def build_path_roles(ep_assignment: DataFrame) -> DataFrame:
    a = ep_assignment.where(F.col("IdCommunity").isNotNull() & F.col("IdPath").isNotNull()
                            & F.col("IdRoleCommunity").isNotNull())
    return a.select(F.col("IdCommunity").alias("Id_Community"), "IdPath", "IdRoleCommunity").distinct()


def path_role_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which community roles are assigned to which learning path."""
    return build_path_roles(Source(spark, source_dir).ep_assignment)


def in_courses(members: DataFrame, courses: DataFrame) -> DataFrame:
    """Each member with each course of its community.

    A large community has many members and many courses.  Its members are dealt
    over groups that each meet all its courses, so the rows come from many tasks
    and none of them is shuffled.  A few members with many courses make many rows
    too, so the members are not broadcast to the few tasks that hold the courses."""
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = members.withColumn("_group", F.pmod(F.hash("username"), F.lit(MEMBER_GROUPS))).repartition(tasks, "IdCommunity", "_group")
    copies = courses.withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(MEMBER_GROUPS - 1))))
    return dealt.join(copies.hint("merge"), ["IdCommunity", "_group"]).drop("_group")


def not_blocked(roles: Column) -> Column:
    return F.exists(roles, lambda role: role != BLOCKED_ROLE)


class EnrolmentInputs:
    """Shared building blocks of the enrolment queries for one source."""

    def __init__(self, s: Source):
        self.s = s
        self.accounts = account_keys(s.persona).select(F.col("PRSN_id").alias("_acc_id"), "username")
        self.courses = courses_of(s).select(*COURSE)

    def members(self) -> DataFrame:
        """Accounts in communities, once per target role and role name, with the source ``roles`` behind these.

        Repeated memberships collapse here, before the join with the courses, so
        the many rows after it are distinct without a shuffle of their own."""
        r = self.s.ruolo_persona_comunita
        m = r.join(self.accounts, r["RLPC_PRSN_id"] == self.accounts["_acc_id"], "inner")
        # a username has one person: grouped by both, rows stay where the join has put them
        return m.groupBy("RLPC_PRSN_id", F.col("RLPC_CMNT_id").alias("IdCommunity"), "username", target_role(F.col("RLPC_TPRL_id")).alias("roleId"),
                         F.col("RLPC_TPRL_nome").alias("TPRL_nome")).agg(F.collect_set("RLPC_TPRL_id").alias("roles")).drop("RLPC_PRSN_id")

    def path_courses(self) -> DataFrame:
        """The path courses that community roles are assigned to, with these ``assigned`` roles."""
        roles = build_path_roles(self.s.ep_assignment).groupBy(F.col("Id_Community").alias("IdCommunity"), F.col("IdPath").alias("Id_Path")).agg(
            F.collect_set("IdRoleCommunity").alias("assigned"))
        return self.courses.where(F.col("Id_Path") > 0).distinct().join(roles, COURSE)

    def community_enrolments(self) -> DataFrame:
        m = self.members().where(not_blocked(F.col("roles")))
        return in_courses(m, self.courses.distinct()).select(*COURSE, "username", "roleId", "TPRL_nome")

    def path_enrolments(self) -> DataFrame:
        rows = in_courses(self.members(), self.path_courses())
        return rows.where(F.arrays_overlap("roles", "assigned")).select(*COURSE, "username", "roleId", "TPRL_nome")


def community_enrolments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each kept account in every course of the communities where it holds a role."""
    return EnrolmentInputs(Source(spark, source_dir)).community_enrolments()


def path_enrolments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account holders enrolled in path courses whose community role is assigned to the path."""
    return EnrolmentInputs(Source(spark, source_dir)).path_enrolments()


def build_inactive(e: EnrolmentInputs, names: DataFrame | None = None, block_size: int = 20,
                   prepare: Callable[[DataFrame], DataFrame] = lambda members: members) -> DataFrame:
    """Suspended enrolments in numbered blocks per course, with ``block_pos``: each row's 0-based place in its block.

    Every course left has all 'Formazione permanente' members of its community,
    so they are numbered once per community and not in each course.  ``names``
    has more columns for the courses (IdCommunity, Id_Path).  ``prepare`` does
    once per member what would be the same in each course; it keeps the columns
    IdCommunity and username."""
    members = e.members().where(F.col("TPRL_nome") == PERMANENT)
    roles = members.select("IdCommunity", F.explode("roles").alias("role")).groupBy("IdCommunity").agg(F.collect_set("role").alias("roles"))
    covered = e.path_courses().join(roles, "IdCommunity").where(F.arrays_overlap("roles", "assigned"))
    courses = e.courses.distinct().join(covered, COURSE, "left_anti")
    if names is not None:
        courses = courses.join(names, COURSE)
    kept = members.where(not_blocked(F.col("roles"))).select("IdCommunity", "username", "roleId", remove_all_ws("username").alias("login"))
    blocks = with_blocks(kept, ["IdCommunity"], ["username", "roleId"], block_size, index_col="block_pos")
    return in_courses(prepare(blocks.withColumn("timeend", F.lit(SUSPENDED_UNTIL).cast("long"))), courses)


def inactive_enrolments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suspended enrolments for 'Formazione permanente' members of courses where
    no path enrolment carries that role, in blocks of 20 per course."""
    return build_inactive(EnrolmentInputs(Source(spark, source_dir))).select(*COURSE, "username", "roleId", "block_id", "timeend")


def group_idnumber(community: Column, role_name: Column) -> Column:
    """Group id: community followed by '123456' for 'Formazione permanente',
    else by the first digit run of the role name (null without digits)."""
    digits = first_digit_run(role_name)
    return F.when(role_name == PERMANENT, F.concat(community.cast("string"), F.lit(PERMANENT_GROUP_SUFFIX))).when(
        digits.isNotNull(), F.concat(community.cast("string"), digits))


def is_group_role(name: Column) -> Column:
    return F.coalesce(name.contains(EDITION) | name.contains(PERMANENT), F.lit(False))


def build_groups(e: EnrolmentInputs) -> DataFrame:
    diary = e.community_enrolments().where(F.col("Id_Path") == 0).select("IdCommunity", "Id_Path", "TPRL_nome")
    a = e.s.ep_assignment.where(F.col("IdCommunity").isNotNull() & F.col("IdPath").isNotNull()
                                & F.col("IdRoleCommunity").isNotNull())
    pc = e.courses.where(F.col("Id_Path") > 0)
    path = a.join(pc, (a["IdCommunity"] == pc["IdCommunity"]) & (a["IdPath"] == pc["Id_Path"]), "inner").select(
        pc["IdCommunity"], pc["Id_Path"], a["TPRL_nome"])
    editions = diary.unionByName(path).where(F.col("TPRL_nome").contains(EDITION)).distinct()
    digits = first_digit_run(F.col("TPRL_nome"))
    editions = editions.where(digits.isNotNull()).select(
        "IdCommunity", "Id_Path", F.col("TPRL_nome").alias("group_name"),
        F.concat(F.col("IdCommunity").cast("string"), digits).alias("group_idnumber"))
    permanent = e.courses.select(
        "IdCommunity", "Id_Path", F.lit(PERMANENT).alias("group_name"),
        F.concat(F.col("IdCommunity").cast("string"), F.lit(PERMANENT_GROUP_SUFFIX)).alias("group_idnumber"))
    return editions.unionByName(permanent)


def course_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Course groups for editions and 'Formazione permanente' with their numeric group id."""
    return build_groups(EnrolmentInputs(Source(spark, source_dir)))


def build_group_members(e: EnrolmentInputs) -> DataFrame:
    """Members of the groups of each course.

    They are made distinct per community before they meet its courses."""
    gid = group_idnumber(F.col("IdCommunity"), F.col("TPRL_nome"))
    members = e.members().where(is_group_role(F.col("TPRL_nome"))).select("IdCommunity", gid.alias("group_idnumber"), "username", "roles").where(
        F.col("group_idnumber").isNotNull())
    members = members.groupBy("IdCommunity", "group_idnumber", "username").agg(F.flatten(F.collect_list("roles")).alias("roles"))
    courses = e.courses.distinct().join(e.path_courses(), COURSE, "left")
    # blocked members are only in path courses that their role is assigned to
    enrolled = not_blocked(F.col("roles")) | F.coalesce(F.arrays_overlap("roles", "assigned"), F.lit(False))
    return in_courses(members, courses).where(enrolled).select(*COURSE, "group_idnumber", "username")


def group_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of each course group: enrolled accounts with an edition or 'Formazione permanente' role."""
    return build_group_members(EnrolmentInputs(Source(spark, source_dir)))


def member_of_group() -> Column:
    return F.when(is_group_role(F.col("TPRL_nome")), group_idnumber(F.col("IdCommunity"), F.col("TPRL_nome")))


def number_active_rows(community: DataFrame, path: DataFrame, block_size: int = 10) -> DataFrame:
    """``build_active_rows`` for enrolments that are tables already, such as hand-off tables.

    Both inputs are distinct rows (as ``EnrolmentInputs`` builds them) and the
    two sides never share a course, so their union needs no distinct of its own."""
    rows = path.unionByName(community.where(F.col("Id_Path") == 0)).where(F.col("roleId") != 0)
    blocks = with_blocks(rows, COURSE, ["username", "roleId", F.col("TPRL_nome").asc_nulls_first()], block_size,
                         index_col="block_pos")
    return blocks.select(*COURSE, "username", "roleId", "TPRL_nome", "block_id", "block_pos", member_of_group().alias("member_of_group"))


class ActiveMembers:
    """Members of communities in the order in which every course numbers its enrolments.

    They are put in order once per community and kept in lists.  A course takes
    the members of some roles from each list, so a member's number there is its
    place among those taken from its list plus what the course took from earlier
    lists.  Each list says how many members of which roles come before it, so
    only members are shuffled and sorted, never the rows of every course."""

    def __init__(self, e: EnrolmentInputs, names: DataFrame | None = None, block_size: int = 10):
        self.block_size = block_size
        courses = e.path_courses().unionByName(e.courses.where(F.col("Id_Path") == 0).distinct(), allowMissingColumns=True)
        self.courses = courses if names is None else courses.join(names, COURSE)
        self.names = [] if names is None else names.drop(*COURSE).columns
        self.in_courses = self._lists(e).join(
            self.courses.withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(MEMBER_GROUPS - 1)))).hint("merge"), ["IdCommunity", "_group"])

    def _lists(self, e: EnrolmentInputs) -> DataFrame:
        """One row per list: its members by role, and how many of each role come before it, with the last of these.

        All members are numbered in one order, by community first, so a list is a
        run of these numbers.  Members are shuffled once more, to the task where
        their list meets the courses; the counts come from one small row per list
        and role."""
        order = ["IdCommunity", "username", "roleId", F.col("TPRL_nome").asc_nulls_first()]
        members = row_index(e.members().where(F.col("roleId") != 0), [], order, "_n").withColumn("roles", F.sort_array("roles")).withColumn(
            "_list", F.floor(F.col("_n") / LIST_LENGTH))
        member = F.struct("_n", "username", remove_all_ws("username").alias("login"), "roleId", "TPRL_nome", member_of_group().alias("member_of_group"))
        in_order = F.sort_array(F.collect_list(F.when(F.col("_n").isNotNull(), member)))

        key = ["IdCommunity", "roles"]
        until = Window.partitionBy(*key).orderBy("_list")
        ends = members.groupBy(*key, "_list").agg(F.count(F.lit(1)).alias("_size"), last_of(in_order, self.block_size).alias("_last"))
        ends = ends.withColumn("_final", F.max("_list").over(Window.partitionBy("IdCommunity"))).select(
            *key, "_list", "_final", F.sum("_size").over(until).alias("_count"), F.lead("_list").over(until).alias("_next"),
            F.flatten(F.collect_list("_last").over(until.rowsBetween(1 - self.block_size, 0))).alias("_last"))
        earlier = ends.where(F.col("_list") < F.col("_final")).select(
            *key, F.explode(F.sequence(F.col("_list") + 1, F.coalesce("_next", "_final"))).alias("_list"), "_count",
            last_of("_last", self.block_size).alias("_last"))

        def by_role(column: str) -> Column:
            return F.collect_list(F.when(F.col(column).isNotNull(), F.struct("roles", F.col(column).alias("of")))).alias(column)

        tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = members.unionByName(earlier, allowMissingColumns=True).withColumn("_group", F.pmod("_list", F.lit(MEMBER_GROUPS))).repartition(
            tasks, "IdCommunity", "_group")
        place = ["IdCommunity", "_group", "_list"]
        held = rows.groupBy(*place, "roles").agg(in_order.alias("_members"), F.max("_count").alias("_count"), F.max("_last").alias("_last"))
        return held.groupBy(*place).agg(*map(by_role, ("_members", "_count", "_last")))

    @staticmethod
    def _taken(column: str) -> Column:
        """What the course takes of a list's ``column``: a diary course everyone but blocked members, a path course the roles assigned to it."""
        return F.transform(F.filter(column, lambda x: F.when(F.col("Id_Path") == 0, not_blocked(x["roles"])).otherwise(
            F.arrays_overlap(x["roles"], F.col("assigned")))), lambda x: x["of"])

    def _numbered(self, *columns: str) -> DataFrame:
        """Each course with each list of its community, and ``_before``: the members that it took from earlier lists."""
        before = F.aggregate(self._taken("_count"), F.lit(0).cast("long"), lambda n, x: n + x)
        return self.in_courses.select(*COURSE, "assigned", *self.names, *columns, before.alias("_before"))

    def rows(self) -> DataFrame:
        """Every enrolment with its block and its 0-based place there."""
        rows = self._numbered("_members").select(
            *COURSE, *self.names, "_before", F.posexplode(F.sort_array(F.flatten(self._taken("_members")))).alias("_place", "_member"))
        number = F.col("_before") + F.col("_place")
        return rows.select(*COURSE, "_member.username", "_member.roleId", "_member.TPRL_nome", F.floor(number / self.block_size).cast("int").alias("block_id"),
                           (number % self.block_size).cast("int").alias("block_pos"), "_member.member_of_group", *self.names, "_member.login")

    def group_rows(self) -> DataFrame:
        """The enrolments that join a group, with ``group_pos``: their 0-based place among those of their block.

        A list may start inside a block, whose first members are then put before
        it, so that the rows can be cut into whole blocks."""
        size = self.block_size
        begun = (F.col("_before") % size).cast("int")
        rows = self._numbered("_list", "_members", "_last").select(
            *COURSE, "_list", F.floor(F.col("_before") / size).alias("_first"),
            F.concat(last_of(F.sort_array(F.flatten(self._taken("_last"))), begun), F.sort_array(F.flatten(self._taken("_members")))).alias("_rows"))
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("_rows") - 1) / size).cast("int")), lambda b: F.filter(
            F.slice("_rows", b * size + 1, size), lambda m: m["member_of_group"].isNotNull()))
        joining = rows.select(*COURSE, "_list", "_first", F.posexplode(F.when(F.size("_rows") > 0, blocks)).alias("_block", "_joining")).select(
            *COURSE, "_list", (F.col("_first") + F.col("_block")).cast("int").alias("block_id"), F.posexplode("_joining").alias("group_pos", "_member"))
        return joining.where(F.col("_member._n") >= F.col("_list") * LIST_LENGTH).select(
            *COURSE, "block_id", "group_pos", "_member.member_of_group", "_member.login")


def last_of(rows: Column | str, n: Column | int) -> Column:
    """The last ``n`` entries of an array, or all if it has fewer."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.slice(rows, F.greatest(F.size(rows) - n, F.lit(0)) + 1, n)


def build_active_rows(e: EnrolmentInputs, names: DataFrame | None = None, block_size: int = 10) -> DataFrame:
    """Path enrolments and diary-course enrolments (path 0) with a role, in
    numbered blocks per course, with ``block_pos``: each row's 0-based place in
    its block.  ``names`` has more columns for the courses (IdCommunity, Id_Path)."""
    return ActiveMembers(e, names, block_size).rows().drop("login")


def active_enrolment_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active enrolments in blocks of ten per course, with the group each row joins."""
    return build_active_rows(EnrolmentInputs(Source(spark, source_dir))).drop("block_pos")


def login_of(plan: DataFrame) -> Column:
    """The login under which accounts are created, read from the plan if it has one."""
    return F.col("login") if "login" in plan.columns else remove_all_ws("username")


def enrolment_requests(plan: DataFrame, courses: DataFrame | None = None) -> DataFrame:
    """Outbox of enrolment requests: one request per (course, block).

    People and courses are named as the requests that create them do: by login
    and by the ``shortname`` that ``courses`` gives for (IdCommunity, Id_Path).

    A plan from ``build_active_rows`` already carries each row's place in
    its block (``block_pos``), and the shortname if asked to, and is used as it
    is, so the outbox adds no shuffle of its own; any other plan gets them here."""
    if "block_pos" in plan.columns:
        numbered = plan.withColumnRenamed("block_pos", "_i")
    else:
        numbered = plan.withColumn("_i", F.row_number().over(
            Window.partitionBy("IdCommunity", "Id_Path", "block_id").orderBy("username", "roleId", "TPRL_nome")) - 1)
    if courses is not None:
        numbered = numbered.join(courses.select(*COURSE, "shortname"), COURSE)
    fields = {"courseid": F.col("shortname"), "roleid": F.col("roleId"), "userid": login_of(plan)}
    return outbox(numbered, "enrol_manual_enrol_users", "enrolments", "block_id", "_i", fields,
                  keys=["IdCommunity", "Id_Path"])


def group_member_requests(plan: DataFrame) -> DataFrame:
    """Outbox of group member requests for the rows of each block that join a group.

    Rows from ``ActiveMembers.group_rows`` carry their place in the request
    (``group_pos``); any other plan gets it here."""
    if "group_pos" in plan.columns:
        numbered = plan.withColumnRenamed("group_pos", "_i")
    else:
        numbered = plan.where(F.col("member_of_group").isNotNull()).withColumn("_i", F.row_number().over(
            Window.partitionBy("IdCommunity", "Id_Path", "block_id").orderBy("username", "roleId", "TPRL_nome")) - 1)
    fields = {"groupid": F.col("member_of_group"), "userid": login_of(plan)}
    return outbox(numbered, "core_group_add_group_members", "members", "block_id", "_i", fields,
                  keys=["IdCommunity", "Id_Path"])


def role_gap_check(spark: SparkSession, source_dir: str, role: int = 44) -> DataFrame:
    """Members holding ``role`` in a community with no assignment of that role on any path of it."""
    s = Source(spark, source_dir)
    r = s.ruolo_persona_comunita.where(F.col("RLPC_TPRL_id") == role).select("RLPC_CMNT_id", "RLPC_PRSN_id")
    a = s.ep_assignment.where(F.col("IdRoleCommunity") == role).select(F.col("IdCommunity").alias("RLPC_CMNT_id"))
    return r.join(a, "RLPC_CMNT_id", "left_anti").distinct()


def members_per_community(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members per community and how many of them have a usable account."""
    s = Source(spark, source_dir)
    acc = account_keys(s.persona).select(F.col("PRSN_id").alias("RLPC_PRSN_id"), F.lit(True).alias("_acc"))
    # one row per member first: a hot community is spread over its members
    r = s.ruolo_persona_comunita.groupBy("RLPC_CMNT_id", "RLPC_PRSN_id").agg(F.count(F.lit(1)).alias("_rows"))
    return r.join(acc, "RLPC_PRSN_id", "left").groupBy("RLPC_CMNT_id").agg(
        F.sum("_rows").alias("enrolment_rows"), F.count(F.lit(1)).alias("members"), F.count("_acc").alias("with_account"))


def role_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each role occurs among memberships, most frequent first.

    The dense rank is the position of a role's row count among the distinct
    counts, numbered by the distributed row-numbering operator, so no step
    gathers all roles into one task."""
    r = Source(spark, source_dir).ruolo_persona_comunita
    agg = r.groupBy("RLPC_TPRL_id").agg(
        F.max("RLPC_TPRL_nome").alias("TPRL_nome"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("RLPC_PRSN_id").alias("members"))
    counts = row_index(agg.select("rows").distinct(), [], [F.negative(F.col("rows"))], "position")
    ranks = counts.select("rows", (F.col("position") + 1).cast("int").alias("rank"))
    return agg.join(ranks, "rows", "inner").select(
        "RLPC_TPRL_id", "TPRL_nome", "rows", "members", "rank").orderBy("rank", "RLPC_TPRL_id")


# Reference SQL (DuckDB dialect) for the enrolment queries.

_ROLE_SQL = ("CASE {c} WHEN -4 THEN 6 WHEN -3 THEN 7 WHEN -2 THEN 2 WHEN 1 THEN 1 WHEN 4 THEN 6 WHEN 8 THEN 4 "
             "WHEN 29 THEN 3 WHEN 15 THEN 5 WHEN 44 THEN 5 WHEN 10 THEN 10 WHEN 16 THEN 11 WHEN 17 THEN 12 "
             "WHEN 18 THEN 13 ELSE 5 END")

ENROLMENT_BASE_SQL = r"""
SELECT RLPC_CMNT_id, RLPC_PRSN_id, RLPC_TPRL_id, RLPC_responsabile, RLPC_attivato, RLPC_abilitato,
  RLPC_TPRL_id >= 34 AS is_group
FROM ruolo_persona_comunita WHERE RLPC_TPRL_id <> -3
"""

PATH_ROLE_ASSIGNMENTS_SQL = r"""
SELECT DISTINCT IdCommunity AS Id_Community, IdPath, IdRoleCommunity FROM ep_assignment
WHERE IdCommunity IS NOT NULL AND IdPath IS NOT NULL AND IdRoleCommunity IS NOT NULL
"""

COMMUNITY_ENROLMENTS_SQL = r"""
WITH acc AS (""" + _ACCOUNTS_SQL + r"""), crs AS (""" + _COURSES_SQL + r""")
SELECT DISTINCT c.IdCommunity, c.Id_Path, a.username, CAST(""" + _ROLE_SQL.format(c="r.RLPC_TPRL_id") + r""" AS INTEGER) AS roleId,
  r.RLPC_TPRL_nome AS TPRL_nome
FROM ruolo_persona_comunita r JOIN acc a ON a.PRSN_id = r.RLPC_PRSN_id JOIN crs c ON c.IdCommunity = r.RLPC_CMNT_id
WHERE r.RLPC_TPRL_id <> -3
"""

PATH_ENROLMENTS_SQL = r"""
WITH acc AS (""" + _ACCOUNTS_SQL + r"""), crs AS (""" + _COURSES_SQL + r"""), pr AS (""" + PATH_ROLE_ASSIGNMENTS_SQL + r""")
SELECT DISTINCT c.IdCommunity, c.Id_Path, a.username, CAST(""" + _ROLE_SQL.format(c="r.RLPC_TPRL_id") + r""" AS INTEGER) AS roleId,
  r.RLPC_TPRL_nome AS TPRL_nome
FROM pr JOIN ruolo_persona_comunita r ON r.RLPC_CMNT_id = pr.Id_Community AND r.RLPC_TPRL_id = pr.IdRoleCommunity
JOIN acc a ON a.PRSN_id = r.RLPC_PRSN_id
JOIN crs c ON c.IdCommunity = pr.Id_Community AND c.Id_Path = pr.IdPath AND c.Id_Path > 0
"""

INACTIVE_ENROLMENTS_SQL = r"""
WITH ce AS (""" + COMMUNITY_ENROLMENTS_SQL + r"""), pe AS (""" + PATH_ENROLMENTS_SQL + r"""),
k AS (
  SELECT * FROM ce WHERE TPRL_nome = 'Formazione permanente'
    AND (IdCommunity, Id_Path) NOT IN (SELECT (IdCommunity, Id_Path) FROM pe WHERE TPRL_nome = 'Formazione permanente')
)
SELECT IdCommunity, Id_Path, username, roleId,
  CAST(floor((row_number() OVER (PARTITION BY IdCommunity, Id_Path ORDER BY username, roleId) - 1) / 20) AS INTEGER) AS block_id,
  1588485600::BIGINT AS timeend
FROM k
"""

_GID_SQL = ("CASE WHEN {n} = 'Formazione permanente' THEN {c}::VARCHAR || '123456' "
            "WHEN regexp_extract({n}, '[0-9]+') <> '' THEN {c}::VARCHAR || regexp_extract({n}, '[0-9]+') END")

COURSE_GROUPS_SQL = r"""
WITH ce AS (""" + COMMUNITY_ENROLMENTS_SQL + r"""), crs AS (""" + _COURSES_SQL + r"""),
ed AS (
  SELECT IdCommunity, Id_Path, TPRL_nome FROM ce WHERE Id_Path = 0
  UNION
  SELECT c.IdCommunity, c.Id_Path, a.TPRL_nome FROM ep_assignment a
  JOIN crs c ON c.IdCommunity = a.IdCommunity AND c.Id_Path = a.IdPath AND c.Id_Path > 0
  WHERE a.IdRoleCommunity IS NOT NULL
)
SELECT IdCommunity, Id_Path, TPRL_nome AS group_name, IdCommunity::VARCHAR || regexp_extract(TPRL_nome, '[0-9]+') AS group_idnumber
FROM ed WHERE contains(TPRL_nome, 'edizione') AND regexp_extract(TPRL_nome, '[0-9]+') <> ''
UNION ALL
SELECT IdCommunity, Id_Path, 'Formazione permanente', IdCommunity::VARCHAR || '123456' FROM crs
"""

GROUP_MEMBERS_SQL = r"""
WITH e AS (SELECT * FROM (""" + COMMUNITY_ENROLMENTS_SQL + r""") UNION ALL SELECT * FROM (""" + PATH_ENROLMENTS_SQL + r"""))
SELECT DISTINCT IdCommunity, Id_Path, """ + _GID_SQL.format(n="TPRL_nome", c="IdCommunity") + r""" AS group_idnumber, username
FROM e WHERE (contains(TPRL_nome, 'edizione') OR contains(TPRL_nome, 'Formazione permanente'))
  AND (""" + _GID_SQL.format(n="TPRL_nome", c="IdCommunity") + r""") IS NOT NULL
"""

ACTIVE_ENROLMENT_PLAN_SQL = r"""
WITH e AS (
  SELECT DISTINCT * FROM (SELECT * FROM (""" + PATH_ENROLMENTS_SQL + r""") UNION ALL SELECT * FROM (""" + COMMUNITY_ENROLMENTS_SQL + r""") WHERE Id_Path = 0)
  WHERE roleId <> 0
)
SELECT IdCommunity, Id_Path, username, roleId, TPRL_nome,
  CAST(floor((row_number() OVER (PARTITION BY IdCommunity, Id_Path ORDER BY username, roleId, TPRL_nome NULLS FIRST) - 1) / 10) AS INTEGER) AS block_id,
  CASE WHEN contains(TPRL_nome, 'edizione') OR contains(TPRL_nome, 'Formazione permanente')
       THEN """ + _GID_SQL.format(n="TPRL_nome", c="IdCommunity") + r""" END AS member_of_group
FROM e
"""

ROLE_GAP_CHECK_SQL = r"""
SELECT DISTINCT RLPC_CMNT_id, RLPC_PRSN_id FROM ruolo_persona_comunita r
WHERE RLPC_TPRL_id = 44 AND NOT EXISTS (
  SELECT 1 FROM ep_assignment a WHERE a.IdCommunity = r.RLPC_CMNT_id AND a.IdRoleCommunity = 44)
"""

MEMBERS_PER_COMMUNITY_SQL = r"""
WITH acc AS (""" + _ACCOUNTS_SQL + r""")
SELECT RLPC_CMNT_id, count(*) AS enrolment_rows, count(DISTINCT RLPC_PRSN_id) AS members,
  count(DISTINCT CASE WHEN a.PRSN_id IS NOT NULL THEN RLPC_PRSN_id END) AS with_account
FROM ruolo_persona_comunita r LEFT JOIN acc a ON a.PRSN_id = r.RLPC_PRSN_id GROUP BY RLPC_CMNT_id
"""

ROLE_FREQUENCY_SQL = r"""
SELECT RLPC_TPRL_id, max(RLPC_TPRL_nome) AS TPRL_nome, count(*) AS rows, count(DISTINCT RLPC_PRSN_id) AS members,
  CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM ruolo_persona_comunita GROUP BY RLPC_TPRL_id
"""


def enrolment_outbox(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolment requests of the active plan, one request per course and block."""
    s = Source(spark, source_dir)
    return enrolment_requests(ActiveMembers(EnrolmentInputs(s), courses_of(s).select(*COURSE, "shortname")).rows())


def group_member_outbox(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group member requests for the rows of each enrolment block that join a group."""
    return group_member_requests(ActiveMembers(EnrolmentInputs(Source(spark, source_dir))).group_rows())
