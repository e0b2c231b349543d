"""Declared schemas of the source extract of the old learning platform.

Every source table is read with an explicit ``StructType`` so that a column's
type never depends on what a reader infers from one file.  Missing values have
one meaning: ``NULL``.

``PROMISES`` records, per table, the columns that must always be filled and
whether the first column is a unique key.  The ingest job uses it to separate
valid rows from rows to quarantine.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

L, I, S, B, D, T = LongType(), IntegerType(), StringType(), BooleanType(), DoubleType(), TimestampNTZType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


SCHEMAS: dict[str, StructType] = {
    # communities, a tree by parent (0 = root)
    "comunita": _schema(
        ("CMNT_id", L), ("CMNT_idPadre", L), ("CMNT_nome", S), ("CMNT_TPCM_id", I),
        ("CMNT_ORGN_id", I), ("CMNT_dataCreazione", T),
    ),
    # learning paths owned by communities
    "ep_path": _schema(
        ("Id", L), ("IdCommunity", L), ("Name", S), ("Description", S), ("DisplayOrder", I),
        ("StartDate", T), ("EndDate", T), ("Status", I), ("_Deleted", B),
    ),
    # sections (units) of a path
    "ep_unit": _schema(
        ("Id", L), ("IdCommunity", L), ("IdPath", L), ("Name", S), ("Description", S),
        ("DisplayOrder", I), ("_Deleted", B),
    ),
    # activities inside a unit; Weight is a duration in minutes
    "ep_activity": _schema(
        ("Id", L), ("IdCommunity", L), ("IdUnit", L), ("IdPath", L), ("Name", S),
        ("Description", S), ("Weight", I), ("DisplayOrder", I), ("_Deleted", B),
    ),
    # content items of an activity
    "ep_subactivity": _schema(
        ("Id", L), ("IdActivity", L), ("IdUnit", L), ("IdPath", L), ("IdCommunity", L),
        ("Name", S), ("Description", S), ("DisplayOrder", I), ("Status", I), ("ContentType", I),
        ("Link", S), ("IdObjectLong", L), ("IdModule", I), ("CodeModule", S), ("Weight", I),
        ("Duration", I), ("_Deleted", B),
    ),
    # people
    "persona": _schema(
        ("PRSN_id", L), ("PRSN_login", S), ("PRSN_nome", S), ("PRSN_cognome", S),
        ("PRSN_codFiscale", S), ("PRSN_mail", S), ("PRSN_LNGU_id", I), ("PRSN_citta", S),
        ("PRSN_TPPR_id", I), ("PRSN_telefono1", S), ("PRSN_cellulare", S),
        ("PRSN_ultimoCollegamento", T),
    ),
    # membership of a person in a community with a role
    "ruolo_persona_comunita": _schema(
        ("RLPC_CMNT_id", L), ("RLPC_PRSN_id", L), ("RLPC_TPRL_id", I), ("RLPC_TPRL_nome", S),
        ("RLPC_responsabile", B), ("RLPC_attivato", B), ("RLPC_abilitato", B),
    ),
    # who is assigned to a path or a part of it
    "ep_assignment": _schema(
        ("Id", L), ("IdPath", L), ("IdCommunity", L), ("IdRoleCommunity", I), ("TPRL_nome", S),
        ("IdPerson", L), ("IdUnit", L), ("IdActivity", L), ("IdSubActivity", L), ("Role", I),
        ("StartDate", T), ("EndDate", T),
    ),
    # progress of a person on a path item
    "ep_stat": _schema(
        ("Id", L), ("IdPerson", L), ("IdPath", L), ("IdUnit", L), ("IdActivity", L),
        ("IdSubActivity", L), ("Completion", I), ("StartDate", T), ("Status", I), ("Mark", I),
    ),
    # lesson-diary time slots with the programme taught
    "orario": _schema(
        ("ORRI_id", L), ("ORRI_EVNT_id", L), ("EVNT_CMNT_id", L), ("ORRI_inizio", T),
        ("ORRI_fine", T), ("PREV_ProgrammaSvolto", S),
    ),
    # raw tracking rows of content packages
    "scorm_track": _schema(
        ("PK", L), ("ICN_COCD_PK", L), ("INSERT_DATE", T), ("fileguid", S), ("LEARNER_ID", S),
        ("ACTIVITY_ID", S), ("SCORM_TYPE", S), ("CMI_LESSON_STATUS", S), ("XML", S),
    ),
    # questionnaire answers, one row per answer item of an attempt
    "qs_risposta": _schema(
        ("RSQS_Id", L), ("RSQS_QSTN_Id", L), ("QSTN_Tipo", I), ("QSGR_CMNT_Id", L),
        ("QSML_Nome", S), ("RSQS_PRSN_Id", L), ("RSQS_QSRD_Id", L), ("RSQS_DataInizio", T),
        ("RSQS_DataFine", T), ("RSQS_IndirizzoIPEnd", S), ("DMND_Id", L), ("DMND_Tipo", I),
        ("LKQD_NumeroDomanda", I), ("DMML_Testo", S), ("DMML_IdLingua", I), ("NumeroOpzione", I),
        ("TestoOpzione", S), ("Peso", D), ("isCorretta", B), ("Valore", I), ("TestoLibero", S),
        ("Numero", D),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SCHEMAS)


# Tables that some extracts carry and others do not.  Jobs that need them take
# them as DataFrames; when an extract has them, they are read with these schemas.
EXTRA_SCHEMAS: dict[str, StructType] = {
    # repository files of a community; FLDS_dimensione is the size in bytes
    "file_disponibile": _schema(
        ("FLDS_id", L), ("FLDS_CMNT_id", L), ("FLDS_nome", S), ("FLDS_GUID", S), ("FLDS_isFile", B),
        ("FLDS_isSCORM", B), ("FLDS_padreID", L), ("FLDS_dimensione", L), ("Extension", S),
    ),
    # files copied to the content server, with the folder they landed in
    "file_transfer": _schema(
        ("Id", L), ("IdFile", L), ("FileUniqueID", S), ("Path", S), ("Filename", S),
        ("ModifiedOn", T), ("IdTransferStatus", I),
    ),
    # completion rules: an activity is open once its source activity is completed
    "ep_rule_completion": _schema(("PathId", L), ("IdSource", L), ("IdDestination", L)),
    # wikis of a community, their sections, topics and topic versions
    "wiki": _schema(("WIKI_id", S), ("WIKI_nome", S), ("WIKI_CMNT_id", L)),
    "wiki_sezione": _schema(
        ("WKSZ_id", S), ("WKSZ_WIKI_id", S), ("WKSZ_nome", S), ("WKSZ_dataInserimento", T),
        ("WKSZ_PRSN_id", L), ("WKSZ_isDeleted", B), ("WKSZ_isDefault", B), ("WKSZ_Descrizione", S),
    ),
    "wiki_topic": _schema(
        ("WKTP_id", S), ("WKTP_WKSZ_id", S), ("WKTP_nome", S), ("WKTP_contenuto", S),
        ("WKTP_dataInserimento", T), ("WKTP_PRSN_id", L), ("WKTP_isDeleted", B),
    ),
    "wiki_topichistory": _schema(
        ("WKTH_id", S), ("WKTH_WKTP_id", S), ("WKTH_nome", S), ("WKTH_contenuto", S),
        ("WKTH_dataModifica", T), ("WKTH_PRSN_id", L), ("WKTH_isDeleted", B),
    ),
    # language versions of a questionnaire and their pages
    "qs_questionario_multilingua": _schema(("QSML_Id", L), ("QSML_QSTN_Id", L), ("QSML_IdLingua", I)),
    "qs_questionario_pagina": _schema(
        ("QSPG_Id", L), ("QSPG_QSML_Id", L), ("QSPG_NumeroPagina", I), ("QSPG_NomePagina", S),
    ),
    # replies of the target to the requests sent to it
    "risposta_servizio": _schema(("RISP_id", L), ("RISP_richiesta", L), ("RISP_funzione", S), ("RISP_data", T), ("RISP_corpo", S)),
    # folders of course material on the content server, named by target course id
    "material_folder": _schema(("course_id", L), ("path", S)),
    # cohorts to create and the community whose courses they join
    "cohorts": _schema(("idnumber", S), ("name", S), ("IdCommunity", L)),
}


# Saved versions of wiki topics as an extract carries them: each with its topic, section and wiki.
WIKI_VERSIONS = _schema(
    ("WKTH_id", L), ("WKTH_WKTP_id", L), ("WKTH_contenuto", S), ("WKTH_nome", S), ("WKTH_dataModifica", T), ("WKTH_PRSN_id", L),
    ("WKTH_isDeleted", B), ("WKTP_nome", S), ("WKTP_dataInserimento", T), ("WKTP_PRSN_id", L), ("WKTP_isDeleted", B), ("WKSZ_id", L),
    ("WKSZ_nome", S), ("WKSZ_Descrizione", S), ("WKSZ_dataInserimento", T), ("WKSZ_PRSN_id", L), ("WKSZ_isDeleted", B),
    ("WKSZ_isDefault", B), ("WIKI_id", L), ("WIKI_nome", S), ("WIKI_CMNT_id", L), ("DisplayAuthors", B),
)


# Columns each source table promises to fill, and whether its first column is a unique key.
PROMISES: dict[str, dict[str, object]] = {
    "comunita": {"filled": ["CMNT_ORGN_id", "CMNT_TPCM_id", "CMNT_dataCreazione", "CMNT_id",
                            "CMNT_idPadre", "CMNT_nome"], "unique": True},
    "ep_path": {"filled": ["DisplayOrder", "Id", "IdCommunity", "Status", "_Deleted"], "unique": True},
    "ep_unit": {"filled": ["DisplayOrder", "Id", "IdCommunity", "IdPath", "_Deleted"], "unique": True},
    "ep_activity": {"filled": ["DisplayOrder", "Id", "IdCommunity", "IdPath", "IdUnit", "Weight",
                               "_Deleted"], "unique": True},
    "ep_subactivity": {"filled": ["CodeModule", "ContentType", "DisplayOrder", "Duration", "Id",
                                  "IdActivity", "IdCommunity", "IdModule", "IdObjectLong", "IdPath",
                                  "IdUnit", "Status", "Weight", "_Deleted"], "unique": True},
    "persona": {"filled": ["PRSN_LNGU_id", "PRSN_TPPR_id", "PRSN_cognome", "PRSN_id", "PRSN_nome"],
                "unique": True},
    "ruolo_persona_comunita": {"filled": ["RLPC_CMNT_id", "RLPC_PRSN_id", "RLPC_TPRL_id",
                                          "RLPC_abilitato", "RLPC_attivato", "RLPC_responsabile"],
                               "unique": False},
    "ep_assignment": {"filled": ["Id", "Role"], "unique": True},
    "ep_stat": {"filled": ["Completion", "Id", "IdPath", "IdPerson", "IdUnit", "StartDate", "Status"],
                "unique": True},
    "orario": {"filled": ["EVNT_CMNT_id", "ORRI_EVNT_id", "ORRI_id", "ORRI_inizio"], "unique": True},
    "scorm_track": {"filled": ["ACTIVITY_ID", "ICN_COCD_PK", "INSERT_DATE", "LEARNER_ID", "PK",
                               "SCORM_TYPE", "fileguid"], "unique": True},
    "qs_risposta": {"filled": ["DMML_IdLingua", "DMND_Id", "DMND_Tipo", "LKQD_NumeroDomanda",
                               "QSGR_CMNT_Id", "QSML_Nome", "QSTN_Tipo", "RSQS_DataInizio", "RSQS_Id",
                               "RSQS_PRSN_Id", "RSQS_QSTN_Id"], "unique": False},
}
