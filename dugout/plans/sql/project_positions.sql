SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
       f[3] AS day_of_week, f[4] AS vis_team, f[5] AS vis_league, f[7] AS home_team, f[8] AS home_league,
       f[13] AS day_night, f[17] AS park,
       f[78] AS umpire_1, f[80] AS umpire_2, f[82] AS umpire_3, f[84] AS umpire_4,
       f[90] AS vis_manager, f[92] AS home_manager, f[102] AS vis_pitcher, f[104] AS home_pitcher,
       f[106] AS vis_batter_1, f[109] AS vis_batter_2, f[112] AS vis_batter_3, f[115] AS vis_batter_4,
       f[118] AS vis_batter_5, f[121] AS vis_batter_6, f[124] AS vis_batter_7, f[127] AS vis_batter_8,
       f[130] AS vis_batter_9,
       f[133] AS home_batter_1, f[136] AS home_batter_2, f[139] AS home_batter_3, f[142] AS home_batter_4,
       f[145] AS home_batter_5, f[148] AS home_batter_6, f[151] AS home_batter_7, f[154] AS home_batter_8,
       f[157] AS home_batter_9,
       f[10] AS vis_score, f[11] AS home_score
FROM distinct_lines WHERE len(f) >= 157
