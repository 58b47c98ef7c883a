"""Fixed schemas of the source relations of the fishery operations system."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S, _TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


OPENING_AREA = T.StructType([
    T.StructField("fa_id", _L), T.StructField("oaa_id", _L), T.StructField("oaa_est_ind", _I)])
OPENING_LICENCE = T.StructType([T.StructField("lic_id", _L), T.StructField("tot_catch_ind", _I)])

SCHEMAS: dict[str, T.StructType] = {
    "fishery": _schema(("fishery_id", _L), ("fishery_nme", _S)),
    "fishry_area": _schema(("fa_id", _L), ("fa_fa_id", _L), ("fa_nme", _S)),
    "season": _schema(("season_id", _L), ("fshry_fishery_id", _L),
                      ("season_start_dtt", _TS), ("season_end_dtt", _TS)),
    "licence": _schema(("lic_id", _L), ("lic_grp_nme", _S), ("figr_cde", _I), ("grag_id", _I),
                       ("lfaa_id", _I), ("spag_id", _I), ("lictype_lictype_cde", _I)),
    "licence_history": _schema(("lic_id", _L), ("vessel_id", _L), ("lic_name", _S),
                               ("valid_from", _TS), ("valid_to", _TS)),
    "fishry_opening": _schema(("opng_id", _L), ("fshry_fishery_id", _L), ("season_id", _L),
                              ("opng_desc", _S), ("pdtype_pdtype_id", _I), ("opng_start_dtt", _TS),
                              ("opng_end_dtt", _TS), ("opng_cat", _S),
                              ("areas", T.ArrayType(OPENING_AREA)),
                              ("licences", T.ArrayType(OPENING_LICENCE)),
                              ("gears", T.ArrayType(_I))),
    "fishing_period": _schema(("pd_id", _L), ("opng_opng_id", _L), ("pdtype_pdtype_id", _I),
                              ("pd_start_dtt", _TS), ("pd_end_dtt", _TS)),
    "catch_report": _schema(("crpt_id", _L), ("pd_pd_id", _L), ("lic_lic_id", _L),
                            ("crpt_logbook_no", _S), ("crpt_flag", _I), ("cdsrc_cdsrc_id", _I),
                            ("cdsrc_nme", _S), ("obsvr_obsvr_id", _I), ("received_dtt", _TS)),
    "fishing_event": _schema(("fe_id", _L), ("crpt_crpt_id", _L), ("fa_fa_id", _L),
                             ("fe_effort", _D)),
    "catch_line": _schema(("fe_fe_id", _L), ("species_species_cde", _S), ("mat_mat_cde", _I),
                          ("catch_released", _I), ("catch_qty", _D)),
    "effort": _schema(("efrt_id", _L), ("pd_pd_id", _L), ("fa_fa_id", _L), ("gear_gear_cde", _I),
                      ("lic_lic_id", _L), ("tctype_tctype_cde", _I), ("efrt_cnt", _D)),
    "total_catch": _schema(("totctch_id", _L), ("efrt_id", _L), ("species_species_cde", _S),
                           ("mat_mat_cde", _I), ("catch_disposition_id", _I), ("totctch_cnt", _D),
                           ("tcstat_tcstat_cde", _I)),
}

#: Relations of the operations system.
SOURCE_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Patrols keep their counts apart from it.
SCHEMAS["patrol_count"] = _schema(("ptrl_id", _L), ("pd_pd_id", _L), ("fa_fa_id", _L), ("boat_cnt", _D))

# Key column of each relation, used for partitioned parallel reads.
PRIMARY_KEYS: dict[str, str] = {
    "fishery": "fishery_id", "fishry_area": "fa_id", "season": "season_id",
    "licence": "lic_id", "licence_history": "lic_id", "fishry_opening": "opng_id",
    "fishing_period": "pd_id", "catch_report": "crpt_id", "fishing_event": "fe_id",
    "catch_line": "fe_fe_id", "effort": "efrt_id", "total_catch": "totctch_id",
}
