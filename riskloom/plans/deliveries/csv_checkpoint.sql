-- The cleaned earlier applications.
SELECT
    * REPLACE (
        if(isnan(amt_application), NULL, amt_application) AS amt_application,
        if(isnan(amt_credit), NULL, amt_credit) AS amt_credit,
        if(isnan(amt_annuity), NULL, amt_annuity) AS amt_annuity,
        if(isnan(amt_down_payment), NULL, amt_down_payment) AS amt_down_payment,
        if(isnan(amt_goods_price), NULL, amt_goods_price) AS amt_goods_price,
        if(isnan(rate_down_payment), NULL, rate_down_payment) AS rate_down_payment,
        if(isnan(cnt_payment), NULL, cnt_payment) AS cnt_payment,
        nullif(if(isnan(days_first_drawing), NULL, days_first_drawing), 365243)
            AS days_first_drawing,
        nullif(if(isnan(days_first_due), NULL, days_first_due), 365243) AS days_first_due,
        nullif(if(isnan(days_last_due_1st_version), NULL, days_last_due_1st_version), 365243)
            AS days_last_due_1st_version,
        nullif(if(isnan(days_last_due), NULL, days_last_due), 365243) AS days_last_due,
        nullif(if(isnan(days_termination), NULL, days_termination), 365243) AS days_termination
    ),
    if(isnan(amt_application / amt_credit), NULL, amt_application / amt_credit) AS app_credit_perc
FROM previous_application
