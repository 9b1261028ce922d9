from playhead.operators import repair_audits, repairs
from playhead.operators.samples import align_plays_schema
from playhead.schemas import MODEL_OVERRIDES, PLAYS, PLAYS_V1
from playhead.sources.landed import read_landed
from playhead.sources.play_log import import_plays
from tests.builders import at_minute, make_df, play
from tests.comparison import assert_same_rows, collect_rows

OVERRIDES = [
    {"device_name": "Basement", "device_model": "AppleTV"},
    {"device_name": "Den HomePod", "device_model": "Other"},
    {"device_name": "Unused HomePod", "device_model": "Other"},
]


def test_migrates_legacy_device_names(spark):
    cases = {
        ("Spotify (Ada): iPhone", "Spotify", None): ("iPhone (Ada)", "Ada", True),
        ("Spotify (Bo): Web Player", "Spotify", None): ("Web Player", "Bo", True),
        ("Spotify (Bo):Desktop", "Spotify", None): ("Spotify (Bo):Desktop", "Bo", True),
        ("Spotify (): TV", "Spotify", None): ("Spotify (): TV", "", True),
        ("Spotify (Ada): iPad", "Other", None): ("iPad", None, True),
        ("Spotify (Ada): iPad", "Spotify", "Bo"): ("iPad (Bo)", "Bo", True),
        ("iphone", "Spotify", "Bo"): ("iphone", "Bo", False),
        (None, None, None): (None, None, False),
    }
    plays_df = make_df(
        spark,
        [
            play(0, device_name=name, app=app, user_name=user)
            for name, app, user in cases
        ],
    )
    repaired_df = repairs.repair_history(
        plays_df, make_df(spark, OVERRIDES, MODEL_OVERRIDES)
    ).orderBy("seq")
    assert collect_rows(repaired_df, "device_name", "user_name", "changed") == list(
        cases.values()
    )


def test_model_and_type_backfill_with_audit(spark):
    overrides_df = make_df(spark, OVERRIDES, MODEL_OVERRIDES)
    plays = [
        play(0, device_name="Den HomePod", media_type="Unknown", series_name="S"),
        play(0, device_name="Den HomePod", media_type=None),
        play(
            0, device_name="Basement", media_type="Unknown", artist="", series_name="S"
        ),
        play(
            0,
            device_name="Basement",
            device_model="X",
            media_type="Unknown",
            series_name="S",
        ),
        play(0, device_name="Shed", media_type="Unknown"),
    ]
    backfilled_df = repairs.backfill_models_and_types(
        make_df(spark, plays), overrides_df
    )
    assert collect_rows(backfilled_df.orderBy("seq"), "device_model", "media_type") == [
        ("HomePodMini", "Music"),
        ("HomePodMini", None),
        ("AppleTV", "Music"),
        ("X", "Video"),
        (None, "Unknown"),
    ]
    assert sorted(
        collect_rows(repair_audits.audit_model_backfill(backfilled_df, overrides_df))
    ) == [
        ("Basement", "AppleTV", 1),
        ("Den HomePod", "HomePodMini", 2),
        ("Unused HomePod", "Other", 0),
    ]


def test_backfill_and_generic_name_migration_are_idempotent(spark, awkward_tables):
    overrides_df = read_landed(spark, awkward_tables, "model_overrides")

    def apply_repairs(plays_df):
        return repairs.backfill_models_and_types(
            repairs.qualify_generic_devices(plays_df), overrides_df
        )

    repaired_df = apply_repairs(read_landed(spark, awkward_tables, "plays"))
    assert_same_rows(
        collect_rows(apply_repairs(repaired_df)), collect_rows(repaired_df)
    )


def test_schema_alignment_matches_columns_by_name(spark):
    reordered_df = make_df(spark, [play(0)], PLAYS_V1).select(*reversed(PLAYS_V1.names))
    aligned_df = align_plays_schema(reordered_df)
    assert aligned_df.schema == PLAYS
    assert collect_rows(align_plays_schema(aligned_df)) == collect_rows(
        make_df(spark, [play(0)])
    )


def test_import_casts_columns_and_assigns_seq_in_timestamp_order(spark, tmp_path):
    external_df = make_df(spark, [play(40), play(0), play(0)], PLAYS_V1).drop("seq")
    import_plays(external_df.withColumn("ts", external_df.ts.cast("string")), tmp_path)
    ts_by_seq = dict(collect_rows(read_landed(spark, tmp_path, "plays"), "seq", "ts"))
    assert [ts_by_seq[seq] for seq in sorted(ts_by_seq)] == [
        at_minute(0),
        at_minute(0),
        at_minute(40),
    ]
