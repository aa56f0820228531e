SELECT
    *,
    if(
        list_reduce(
            [('0x' || digit)::INT FOR digit IN split(md5(date || ' 00:00:00_' || hour), '')],
            lambda so_far, digit: (so_far * 16 + digit) % 100
        ) < 80,
        'train', 'validation'
    ) AS sample
FROM finite_history
WHERE functioning_day = 'Yes' AND rented_bike_count >= 0
