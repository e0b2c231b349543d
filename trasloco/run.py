"""Command line: run migration jobs and write their hand-off tables.

    python -m trasloco.run --source /data/extract --out /data/handoff \\
        [--csv] [--checkpoint-dir /shared/checkpoints] [job ...]

Each job's result is written to ``<out>/<job>`` as Parquet (and as header
CSV with ``--csv``, for the loading stage).  Without job names every batch
job runs.  A job's folder is overwritten, so rerunning after a stop leaves
no duplicates.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trasloco.plans import (
    catalogue,
    completion_rules,
    course_content,
    diary,
    enrolments,
    layout,
    materials,
    profiles,
    progress,
    quality,
    question_banks,
    questionnaires,
    replies,
    reports,
    requests,
    scorm,
    sizing,
    users,
    wiki,
    wiki_versions,
)
from trasloco.session import build_session
from trasloco.sources.handoff import write_csv, write_parquet
from trasloco.sources.schemas import WIKI_VERSIONS
from trasloco.sources.tables import read_table, table_path

Job = Callable[[SparkSession, str], DataFrame]

HANDOFF_JOBS: dict[str, Job] = {
    # accounts
    "user_accounts": users.user_accounts,
    "user_duplicates": users.user_duplicates,
    "user_create_plan": users.user_create_plan,
    # categories, courses and layout
    "community_categories": catalogue.community_categories,
    "category_load_plan": catalogue.category_load_plan,
    "course_catalogue": catalogue.course_catalogue,
    "course_route": sizing.course_route,
    "path_sections": layout.path_sections,
    "path_subsections": layout.path_subsections,
    "path_activities": layout.path_activities,
    "section_slot_placement": layout.section_slot_placement,
    "description_file_links": layout.description_file_links,
    "module_routing": layout.module_routing,
    "path_materials": layout.path_materials,
    "section_summaries": layout.section_summaries,
    # enrolments and groups
    "enrolment_base": enrolments.enrolment_base,
    "path_role_assignments": enrolments.path_role_assignments,
    "community_enrolments": enrolments.community_enrolments,
    "path_enrolments": enrolments.path_enrolments,
    "active_enrolment_plan": enrolments.active_enrolment_plan,
    "inactive_enrolments": enrolments.inactive_enrolments,
    "course_groups": enrolments.course_groups,
    "group_members": enrolments.group_members,
    # progress
    "completed_activities": progress.completed_activities,
    "started_activities": progress.started_activities,
    "completion_events": progress.completion_events,
    # lesson diary
    "lesson_diary": diary.lesson_diary,
    "diary_session_plan": diary.diary_session_plan,
    "diary_materials": diary.diary_materials,
    # package tracking
    "scorm_tracks": scorm.scorm_tracks,
    "scorm_track_plan": scorm.scorm_track_plan,
    # questionnaires
    "questionnaire_catalogue": questionnaires.questionnaire_catalogue,
    "question_export": questionnaires.question_export,
    "choice_question_options": questionnaires.choice_question_options,
    "dropdown_options": questionnaires.dropdown_options,
    "rating_question_options": questionnaires.rating_question_options,
    "numeric_text_questions": questionnaires.numeric_text_questions,
    "random_quiz_answers": questionnaires.random_quiz_answers,
    "survey_answers": questionnaires.survey_answers,
    "answer_export": questionnaires.answer_export,
    "quiz_attempt_plan": questionnaires.quiz_attempt_plan,
    "survey_responses": questionnaires.survey_responses,
    "container_courses": questionnaires.container_courses,
    # request tables, in the order in which the target needs them
    "duplicate_account_links": users.duplicate_account_links,
    "user_create_outbox": users.user_create_outbox,
    "category_create_outbox": requests.category_create_outbox,
    "course_create_outbox": requests.course_create_outbox,
    "attendance_outbox": requests.attendance_outbox,
    "group_create_outbox": requests.group_create_outbox,
    "enrolment_outbox": enrolments.enrolment_outbox,
    "group_member_outbox": enrolments.group_member_outbox,
    "suspended_enrolment_outbox": requests.suspended_enrolment_outbox,
    "completion_outbox": requests.completion_outbox,
    "scorm_tracking_outbox": scorm.scorm_tracking_outbox,
    "quiz_attempt_outbox": questionnaires.quiz_attempt_outbox,
    "survey_response_outbox": questionnaires.survey_response_outbox,
    "section_update_outbox": course_content.section_update_outbox,
    "question_bank_outbox": question_banks.question_bank_outbox,
    # checks and reports
    "referential_check": quality.referential_check,
    "history_coverage": reports.history_coverage,
    "survey_results": reports.survey_results,
    "quiz_item_analysis": reports.quiz_item_analysis,
    "category_display_order": catalogue.category_display_order,
    "learning_sessions": scorm.learning_sessions,
    "extract_profile": profiles.extract_profile,
}

# Jobs over tables that not every extract carries (sources.schemas.EXTRA_SCHEMAS);
# they run only when named.
EXTRA_JOBS: dict[str, Job] = {
    "cohort_plan": catalogue.cohort_plan,
    "file_materials": materials.file_materials,
    "file_transfer_paths": materials.file_transfer_paths,
    "wiki_export": wiki.wiki_export,
    "questionnaire_pages": questionnaires.questionnaire_pages,
    "completion_rule_order": completion_rules.completion_rule_order,
    "upload_batches": materials.upload_batches,
    "module_create_outbox": course_content.module_create_outbox,
    "wiki_version_changes": wiki_versions.wiki_version_changes,
    "request_outcomes": replies.request_outcomes,
}


# Further tables that some jobs write below the output folder, in a folder of their own.
SIDE_TABLES: dict[str, Callable[[SparkSession, str, str], object]] = {
    "answer_export": lambda spark, source_dir, out_dir: questionnaires.write_answer_tables(
        questionnaires.answer_export(spark, source_dir), out_dir),
    "referential_check": quality.quarantine_missing_references,
    "source_ingest": quality.source_ingest,
    "completion_rule_order": completion_rules.write_rules_in_loops,
    "module_create_outbox": lambda spark, source_dir, out_dir: write_parquet(course_content.items_without_module(spark, source_dir), out_dir),
    "wiki_version_changes": lambda spark, source_dir, out_dir: wiki_versions.write_versions_to_migrate(
        spark.read.schema(WIKI_VERSIONS).parquet(table_path(source_dir, "wiki_topichistory")), out_dir),
    "request_outcomes": lambda spark, source_dir, out_dir: replies.write_load_results(read_table(spark, source_dir, "risposta_servizio"), out_dir),
}


def run(spark: SparkSession, source_dir: str, out_dir: str, names: list[str], csv: bool = False) -> None:
    """Write the hand-off table of each job; a second run into the same folder replaces them."""
    for name in names:
        if name in SIDE_TABLES:
            SIDE_TABLES[name](spark, source_dir, f"{out_dir.rstrip('/')}/{name}_tables")
        if name not in {**HANDOFF_JOBS, **EXTRA_JOBS}:
            continue
        df = {**HANDOFF_JOBS, **EXTRA_JOBS}[name](spark, source_dir)
        write_parquet(df, f"{out_dir.rstrip('/')}/{name}")
        if csv and not any(f.dataType.typeName() in ("array", "map", "struct") for f in df.schema.fields):
            write_csv(spark.read.parquet(f"{out_dir.rstrip('/')}/{name}"), f"{out_dir.rstrip('/')}/csv/{name}")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("--source", required=True, help="folder with one <table>.parquet per source table")
    ap.add_argument("--out", required=True, help="folder for the hand-off tables")
    ap.add_argument("--csv", action="store_true", help="also write header CSV files")
    ap.add_argument("--checkpoint-dir", help="shared folder for checkpoints (if the cluster sets none)")
    ap.add_argument("jobs", nargs="*", help=f"jobs to run (default all of: {', '.join(HANDOFF_JOBS)}; "
                                            f"on request: source_ingest, {', '.join(EXTRA_JOBS)})")
    args = ap.parse_args(argv)
    spark = build_session()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    run(spark, args.source, args.out, args.jobs or list(HANDOFF_JOBS), args.csv)


if __name__ == "__main__":
    main()
