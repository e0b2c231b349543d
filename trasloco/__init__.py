"""trasloco: Spark jobs that prepare a learning platform's records for
migration to another platform (accounts, course tree, layout, enrolments,
progress, questionnaires, package tracking) and write hand-off tables and
request outboxes for the loading stage."""

__version__ = "0.1.0"
