-- Three adult cohorts per area, ranked by the share of the youngest.
WITH cohorts AS (
    SELECT zip_loc_code AS zip_code,
        male_18_19 + male_20 + male_21 + male_22_24 + male_25_29 + female_18_19
            + female_20 + female_21 + female_22_24 + female_25_29 AS millennials,
        male_30_34 + male_35_39 + male_40_44 + male_45_49 + male_50_54
            + female_30_34 + female_35_39 + female_40_44 + female_45_49
            + female_50_54 AS gen_x,
        male_55_59 + male_60_61 + male_62_64 + male_65_66 + male_67_69 + male_70_74
            + male_75_79 + male_80_84 + male_85_up + female_55_59 + female_60_61
            + female_62_64 + female_65_66 + female_67_69 + female_70_74
            + female_75_79 + female_80_84 + female_85_up AS boomers,
        millennials / nullif(millennials + gen_x + boomers, 0) AS millennial_share
    FROM census_age
)
SELECT *, rank() OVER (ORDER BY millennial_share DESC NULLS LAST) AS share_rank FROM cohorts
