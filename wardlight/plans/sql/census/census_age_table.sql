-- Residents by sex and age, one wide row per geography.
-- uses: newest_census_answers
SELECT geoid, zip_loc_code,
    estimates['B01001001'] AS total,
    estimates['B01001002'] AS total_male,
    estimates['B01001003'] AS total_male_0_to_4_years,
    estimates['B01001004'] AS total_male_5_to_9_years,
    estimates['B01001005'] AS total_male_10_to_14_years,
    estimates['B01001006'] AS total_male_15_to_17_years,
    estimates['B01001007'] AS total_male_18_to_19_years,
    estimates['B01001008'] AS total_male_20_years,
    estimates['B01001009'] AS total_male_21_years,
    estimates['B01001010'] AS total_male_22_to_24_years,
    estimates['B01001011'] AS total_male_25_to_29_years,
    estimates['B01001012'] AS total_male_30_to_34_years,
    estimates['B01001013'] AS total_male_35_to_39_years,
    estimates['B01001014'] AS total_male_40_to_44_years,
    estimates['B01001015'] AS total_male_45_to_49_years,
    estimates['B01001016'] AS total_male_50_to_54_years,
    estimates['B01001017'] AS total_male_55_to_59_years,
    estimates['B01001018'] AS total_male_60_to_61_years,
    estimates['B01001019'] AS total_male_62_to_64_years,
    estimates['B01001020'] AS total_male_65_to_66_years,
    estimates['B01001021'] AS total_male_67_to_69_years,
    estimates['B01001022'] AS total_male_70_to_74_years,
    estimates['B01001023'] AS total_male_75_to_79_years,
    estimates['B01001024'] AS total_male_80_to_84_years,
    estimates['B01001025'] AS total_male_85_years_and_over,
    estimates['B01001026'] AS total_female,
    estimates['B01001027'] AS total_female_0_to_4_years,
    estimates['B01001028'] AS total_female_5_to_9_years,
    estimates['B01001029'] AS total_female_10_to_14_years,
    estimates['B01001030'] AS total_female_15_to_17_years,
    estimates['B01001031'] AS total_female_18_to_19_years,
    estimates['B01001032'] AS total_female_20_years,
    estimates['B01001033'] AS total_female_21_years,
    estimates['B01001034'] AS total_female_22_to_24_years,
    estimates['B01001035'] AS total_female_25_to_29_years,
    estimates['B01001036'] AS total_female_30_to_34_years,
    estimates['B01001037'] AS total_female_35_to_39_years,
    estimates['B01001038'] AS total_female_40_to_44_years,
    estimates['B01001039'] AS total_female_45_to_49_years,
    estimates['B01001040'] AS total_female_50_to_54_years,
    estimates['B01001041'] AS total_female_55_to_59_years,
    estimates['B01001042'] AS total_female_60_to_61_years,
    estimates['B01001043'] AS total_female_62_to_64_years,
    estimates['B01001044'] AS total_female_65_to_66_years,
    estimates['B01001045'] AS total_female_67_to_69_years,
    estimates['B01001046'] AS total_female_70_to_74_years,
    estimates['B01001047'] AS total_female_75_to_79_years,
    estimates['B01001048'] AS total_female_80_to_84_years,
    estimates['B01001049'] AS total_female_85_years_and_over
FROM newest_census_answers
WHERE table_id = 'B01001'
