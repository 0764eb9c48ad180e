-- Payments per loan, then loans and cards per borrower.
WITH known AS (
    SELECT
        sk_id_prev,
        sk_id_curr,
        if(isnan(COLUMNS('^((amt|days|num).*)')), NULL, COLUMNS('^((amt|days|num).*)')) AS "\1"
    FROM installments_payments
),
payments AS (
    SELECT
        *,
        if(isnan(amt_payment / amt_instalment), NULL, amt_payment / amt_instalment) AS payment_perc,
        amt_instalment - amt_payment AS payment_diff,
        greatest(days_entry_payment - days_instalment, 0) AS dpd,
        greatest(days_instalment - days_entry_payment, 0) AS dbd
    FROM known
),
paid AS (
    SELECT
        sk_id_prev,
        count(*) AS payment_size,
        avg(dpd) AS dpd_mean,
        coalesce(sum(amt_payment), 0) AS paid_sum
    FROM payments
    GROUP BY sk_id_prev
),
loans AS (FROM previous_application LEFT JOIN paid USING (sk_id_prev)),
of_loans AS (
    SELECT
        sk_id_curr,
        count(*) AS loan_count,
        avg(payment_size) AS loan_payment_size_mean,
        coalesce(sum(payment_size), 0)::DOUBLE AS loan_payment_size_sum,
        avg(dpd_mean) AS loan_dpd_mean_mean,
        max(dpd_mean)::DOUBLE AS loan_dpd_mean_max,
        avg(paid_sum) AS loan_paid_sum_mean,
        coalesce(sum(paid_sum), 0)::DOUBLE AS loan_paid_sum_sum
    FROM loans
    GROUP BY sk_id_curr
),
of_cards AS (
    SELECT
        sk_id_curr,
        count(*) AS card_count,
        avg(payment_size) AS card_payment_size_mean,
        coalesce(sum(payment_size), 0)::DOUBLE AS card_payment_size_sum,
        avg(dpd_mean) AS card_dpd_mean_mean,
        max(dpd_mean)::DOUBLE AS card_dpd_mean_max,
        avg(paid_sum) AS card_paid_sum_mean,
        coalesce(sum(paid_sum), 0)::DOUBLE AS card_paid_sum_sum
    FROM loans
    WHERE name_contract_type = 'Card'
    GROUP BY sk_id_curr
)
SELECT * FROM of_loans LEFT JOIN of_cards USING (sk_id_curr)
