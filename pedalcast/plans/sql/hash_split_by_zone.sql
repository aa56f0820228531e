SELECT
    obs_id, system_id, zone_id,
    list_reduce(
        [('0x' || digit)::INT FOR digit IN split(md5(system_id || '_' || zone_id), '')],
        lambda so_far, digit: (so_far * 16 + digit) % 100
    ) AS bucket,
    if(bucket < 80, 'train', 'validation') AS sample
FROM hourly_demand
