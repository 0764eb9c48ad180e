"""DDL schemas for reading the lender's eight input tables from CSV."""

_DOCUMENT_FLAGS = ", ".join(f"flag_document_{number} int" for number in range(2, 22))

_APPLICATION_DDL = f"""
    name_contract_type string, code_gender string, flag_own_car string, flag_own_realty string,
    name_income_type string, name_education_type string, name_family_status string,
    occupation_type string, organization_type string,
    amt_income_total double, amt_credit double, amt_annuity double, amt_goods_price double,
    days_birth int, days_employed int, days_last_phone_change double, own_car_age double,
    cnt_children int, cnt_fam_members double,
    ext_source_1 double, ext_source_2 double, ext_source_3 double,
    {_DOCUMENT_FLAGS},
    flag_mobile int, flag_phone int, flag_email int, region_flag_urban int
"""

SCHEMAS = {
    "application_train": f"sk_id_curr bigint, target int, {_APPLICATION_DDL}",
    "application_test": f"sk_id_curr bigint, {_APPLICATION_DDL}",
    "bureau": """
        sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_type string,
        days_credit int, days_credit_enddate double, days_credit_update int,
        credit_day_overdue int, amt_credit_max_overdue double, amt_credit_sum double,
        amt_credit_sum_debt double, amt_credit_sum_overdue double, amt_credit_sum_limit double,
        amt_annuity double, cnt_credit_prolong int
    """,
    "bureau_balance": "sk_id_bureau bigint, months_balance int, status string",
    "previous_application": """
        sk_id_prev bigint, sk_id_curr bigint, name_contract_type string,
        name_contract_status string, name_loan_purpose string, amt_application double,
        amt_credit double, amt_annuity double, amt_down_payment double, amt_goods_price double,
        hour_appr_process_start int, rate_down_payment double, days_decision int,
        cnt_payment double, days_first_drawing double, days_first_due double,
        days_last_due_1st_version double, days_last_due double, days_termination double
    """,
    "pos_cash_balance": """
        sk_id_prev bigint, sk_id_curr bigint, months_balance int, sk_dpd int, sk_dpd_def int,
        name_contract_status string
    """,
    "installments_payments": """
        sk_id_prev bigint, sk_id_curr bigint, num_instalment_version double,
        num_instalment_number int, days_instalment double, days_entry_payment double,
        amt_instalment double, amt_payment double
    """,
    "credit_card_balance": """
        sk_id_prev bigint, sk_id_curr bigint, months_balance int, amt_balance double,
        amt_credit_limit double, amt_drawings double, amt_payment_total double,
        cnt_drawings int, sk_dpd int, name_contract_status string
    """,
}
