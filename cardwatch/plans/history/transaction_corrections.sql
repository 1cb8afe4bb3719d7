WITH daily AS (
    SELECT * FROM card_transactions
    WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, file_date
        ORDER BY transaction_date DESC, amount DESC NULLS LAST, card_num DESC NULLS LAST, oper_type DESC NULLS LAST,
            oper_result DESC NULLS LAST, terminal DESC NULLS LAST
    ) = 1
)
SELECT this.transaction_id, this.file_date, earlier.file_date AS previous_date,
    if(this.transaction_date IS DISTINCT FROM earlier.transaction_date, ['transaction_date'], [])
    || if(this.amount IS DISTINCT FROM earlier.amount, ['amount'], [])
    || if(this.card_num IS DISTINCT FROM earlier.card_num, ['card_num'], [])
    || if(this.oper_type IS DISTINCT FROM earlier.oper_type, ['oper_type'], [])
    || if(this.oper_result IS DISTINCT FROM earlier.oper_result, ['oper_result'], [])
    || if(this.terminal IS DISTINCT FROM earlier.terminal, ['terminal'], []) AS changed_columns,
    (this.amount::DECIMAL(28, 2) - earlier.amount)::DECIMAL(28, 2) AS amount_change
FROM daily AS this
ASOF JOIN daily AS earlier ON this.transaction_id = earlier.transaction_id AND this.file_date > earlier.file_date
