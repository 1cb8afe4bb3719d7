-- uses: recent_attempts
SELECT file_date, card_num, transaction_id, transaction_date, amount, previous_amount,
    (moves[-1] = 'up')::INT AS rising,
    len([step FOR step IN moves IF step = 'up']) AS rising_count,
    len([success FOR success IN successes IF success]) AS success_count,
    if(len(moves) = 4, floor(seconds)::BIGINT, NULL) AS span_seconds
FROM recent_attempts
