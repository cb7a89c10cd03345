-- The well-formed lines of the archive, split into their fields.
WITH split AS (
    SELECT line_no, [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
    ] AS f
    FROM archive_lines
    WHERE line_text <> (SELECT arg_min(line_text, line_no) FROM archive_lines)
      AND regexp_full_match(line_text || ',', '(?:("(?:[^"]|"")*"|[^",][^,]*|),){52}')
)
SELECT
    line_no, f[1] AS unique_key, f[2] AS created_date, f[3] AS closed_date, f[4] AS agency,
    f[5] AS agency_name, f[6] AS complaint_type, f[7] AS complaint_descriptor,
    f[8] AS location_type, f[9] AS incident_zip, f[10] AS incident_address,
    f[11] AS street_name, f[12] AS cross_street_1, f[13] AS cross_street_2,
    f[14] AS intersection_street_1, f[15] AS intersection_street_2, f[16] AS address_type,
    f[17] AS city, f[18] AS landmark, f[19] AS facility_type, f[20] AS request_status,
    f[21] AS due_date, f[22] AS resolution_action_updated_date, f[23] AS community_board,
    f[24] AS borough, f[25] AS x_coordinate_state_plane, f[26] AS y_coordinate_state_plane,
    f[27] AS park_facility_name, f[28] AS park_borough, f[29] AS school_name,
    f[30] AS school_number, f[31] AS school_region, f[32] AS school_code,
    f[33] AS school_phone_number, f[34] AS school_address, f[35] AS school_city,
    f[36] AS school_state, f[37] AS school_zip, f[38] AS school_not_found,
    f[39] AS school_citywide_complaint, f[40] AS vehicle_type, f[41] AS taxi_company_borough,
    f[42] AS taxi_pick_up_location, f[43] AS bridge_highway_name,
    f[44] AS bridge_highway_direction, f[45] AS road_ramp, f[46] AS bridge_highway_segment,
    f[47] AS garage_lot_name, f[48] AS ferry_direction, f[49] AS ferry_terminal_name,
    f[50] AS latitude, f[51] AS longitude, f[52] AS location_point
FROM split
