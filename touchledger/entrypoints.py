"""Runnable reports: each function takes a session and a folder of input tables.

The folder holds one ``<table>.parquet`` per input (see
:mod:`touchledger.sources.schemas`).  Every function reads what it needs with
declared schemas, builds its plan and returns the result ``DataFrame``
without collecting it.  Jobs that write tables put them under the shared
folder returned by :func:`touchledger.sources.shared_root`.

Cleaning keeps only months closed before the run date: today, or the date in
the environment variable ``TOUCHLEDGER_AS_OF`` (YYYY-MM-DD), which lets a
rerun over the same exports yield the same tables.
"""

from __future__ import annotations

import os
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.plans import (
    attribution,
    campaigns,
    channel_models,
    cleaning,
    conversion_upload,
    forecast,
    fuzzy_contacts,
    identity,
    job_value,
    jobs_history,
    lead_scoring,
    matching,
    quality,
    refresh,
    reports,
    roas,
    spend,
    touches,
    uncertainty,
)
from touchledger.sources import Sources
from touchledger.sources.sinks import dataset_tag, ensure_checkpoint_dir, shared_root


def run_date() -> str | None:
    """The run date from ``TOUCHLEDGER_AS_OF``; None stands for today."""
    return os.environ.get("TOUCHLEDGER_AS_OF") or None


def _output_root(spark: SparkSession, source_dir: str) -> str:
    """Folder on shared storage for the tables written from one set of inputs."""
    return f"{shared_root(spark)}/tables/{dataset_tag(os.path.abspath(source_dir))}"


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def _jobs(s: Sources) -> DataFrame:
    return cleaning.clean_jobs(s.read("raw_jobs"), s.read("business_units"))


def _calls(s: Sources, as_of=None) -> DataFrame:
    return cleaning.clean_calls(s.read("raw_calls"), s.read("call_mapping"), as_of or run_date())


def _forms(s: Sources, as_of=None) -> DataFrame:
    return cleaning.clean_forms(s.read("raw_forms"), s.read("form_mapping"), as_of or run_date())


# ---------------------------------------------------------------- cleaning


def clean_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _jobs(_src(spark, source_dir))


def clean_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    return _calls(_src(spark, source_dir))


def clean_forms(spark: SparkSession, source_dir: str) -> DataFrame:
    return _forms(_src(spark, source_dir))


# ---------------------------------------------------------------- ROAS


def paid_search_roas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the ROAS table in the shared folder; see :func:`refresh.refresh_paid_search_roas` for its parameters."""
    target = f"{_output_root(spark, source_dir)}/paid_search_roas"
    return refresh.refresh_paid_search_roas(_src(spark, source_dir), target, as_of=run_date())


def keyword_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return roas.keyword_facts(s.read("keyword_metrics"), s.read("keyword_conversions"))


def keyword_facts_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return roas.keyword_facts_dedup(s.read("keyword_metrics"), s.read("keyword_conversions"))


def call_touch_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return roas.call_touch_revenue(_jobs(s), _calls(s))


def form_touch_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return roas.form_touch_matches(_jobs(s), _forms(s))


def paid_search_roas_multi_window(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return roas.paid_search_roas_multi_window(_jobs(s), _calls(s), _forms(s), s.read("business_units"))


def lead_booking_model(spark: SparkSession, source_dir: str, since: str = "2024-07-01") -> DataFrame:
    """Chance that each paid-search call from ``since`` on leads to a booked job, learned from the calls before."""
    s = _src(spark, source_dir)
    return lead_scoring.score_leads(lead_scoring.lead_examples(_jobs(s), _calls(s)), since)


def offline_conversion_upload(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Report new and changed job revenue by click id to the table at ``target``, a new one if left out."""
    s = _src(spark, source_dir)
    versions = jobs_history.job_versions(s.read("raw_jobs"), s.read("business_units"))
    reported = conversion_upload.conversion_reports(versions, _calls(s), _forms(s))
    return conversion_upload.write_upload(reported, target or f"{shared_root(spark)}/conversion_uploads/{uuid.uuid4().hex}")


# ---------------------------------------------------------------- matching


def match_jobs_to_touches(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return matching.match_jobs_to_touches(_jobs(s), s.read("touch_contacts"))


def fuzzy_contact_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service requests and the jobs of the same household, by name and address."""
    s = _src(spark, source_dir)
    return fuzzy_contacts.fuzzy_contact_matching(s.read("service_requests"), _current(s))


def contact_token_index(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return matching.contact_token_index(_jobs(s), s.read("touch_contacts"))


# ---------------------------------------------------------------- campaigns


def _conversions(s: Sources) -> DataFrame:
    return campaigns.campaign_conversions(s.read("ad_conversions"), s.read("account_mapping"), s.read("tactic_mapping"))


def campaign_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _conversions(_src(spark, source_dir))


def decode_campaign_names(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return campaigns.decode_campaign_names(
        s.read("keyword_metrics").select("campaign"),
        s.read("keyword_conversions").select("campaign"),
        s.read("ad_conversions").select("campaign_name"),
    )


def classify_conversion_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaigns.classify_conversion_names(_src(spark, source_dir).read("ad_conversions"))


def conversions_by_account_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaigns.conversions_by_account_month(_conversions(_src(spark, source_dir)))


def conversion_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaigns.conversion_type_mix(_conversions(_src(spark, source_dir)))


def location_visits_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaigns.location_visits_by_campaign(_conversions(_src(spark, source_dir)))


def campaign_naming_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return campaigns.campaign_naming_violations(
        s.read("keyword_metrics"), s.read("keyword_conversions"), s.read("ad_conversions")
    )


# ---------------------------------------------------------------- ROAS reports


def _roas(s: Sources) -> DataFrame:
    return roas.paid_search_roas(
        _jobs(s), _calls(s), _forms(s), s.read("keyword_metrics"), s.read("keyword_conversions"), s.read("business_units")
    )


def _facts(s: Sources) -> DataFrame:
    return roas.keyword_facts(s.read("keyword_metrics"), s.read("keyword_conversions"))


def _current(s: Sources) -> DataFrame:
    return jobs_history.current_jobs(s.read("raw_jobs"), s.read("business_units"))


def roas_by_campaign_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.roas_by_campaign_month(_roas(_src(spark, source_dir)))


def roas_by_geography_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.roas_by_geography_month(_roas(_src(spark, source_dir)))


def roas_by_keyword(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.roas_by_keyword(_roas(_src(spark, source_dir)))


def cost_per_booked_job_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cost_per_booked_job_by_campaign(_roas(_src(spark, source_dir)))


def roas_confidence_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return uncertainty.roas_confidence_intervals(_roas(_src(spark, source_dir)))


def search_phrase_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend.search_phrase_performance(_roas(_src(spark, source_dir)))


def revenue_forecast_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue that each campaign's budget for the next quarter should bring, by month."""
    s = _src(spark, source_dir)
    today = date.fromisoformat(run_date() or date.today().isoformat())
    months = forecast.campaign_months(_roas(s), s.read("media_plan"))
    return forecast.revenue_forecast(months, forecast.next_quarter(today), today)


def job_value_model(spark: SparkSession, source_dir: str, since: str = "2024-07-01") -> DataFrame:
    """Revenue to expect of each job from ``since`` on, learned from the jobs before."""
    s = _src(spark, source_dir)
    return job_value.predict_values(job_value.job_examples(_current(s), s.read("job_scopes"), _calls(s), _forms(s)), since)


def budget_pacing_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return spend.budget_pacing_daily(_facts(s), s.read("media_plan"))


def wasted_spend_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.wasted_spend_keywords(_roas(_src(spark, source_dir)))


def top_keywords_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_keywords_by_revenue(_roas(_src(spark, source_dir)))


def platform_vs_attributed_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.platform_vs_attributed_conversions(_roas(_src(spark, source_dir)))


def keyword_spend_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.keyword_spend_daily(_facts(_src(spark, source_dir)))


def keyword_match_type_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return reports.keyword_match_type_performance(_facts(s), _roas(s))


def lookback_window_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return reports.lookback_window_sensitivity(_jobs(s), _calls(s), _forms(s), s.read("business_units"))


def touch_to_job_lag_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return reports.touch_to_job_lag_histogram(_jobs(s), _calls(s), _forms(s), s.read("business_units"))


def cross_channel_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return reports.cross_channel_jobs(_jobs(s), _calls(s), _forms(s), s.read("business_units"))


def orphan_paid_touches(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return reports.orphan_paid_touches(_jobs(s), _calls(s), _forms(s))


def unattributed_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return reports.unattributed_jobs(_jobs(s), _calls(s), _forms(s), s.read("business_units"))


def spend_response_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.spend_response_curve(reports.roas_by_campaign_month(_roas(_src(spark, source_dir))))


def tracking_number_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return reports.tracking_number_performance(_calls(s), _jobs(s))


def zip_code_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return reports.zip_code_revenue(_current(s), _roas(s))


def daily_marketing_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return reports.daily_marketing_dashboard(_facts(s), _calls(s), _forms(s), _current(s), _roas(s))


# ---------------------------------------------------------------- job history


def current_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per job; :func:`touchledger.streaming.runs.current_jobs` keeps the same table up to date."""
    return _current(_src(spark, source_dir))


def customer_lifetime_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs_history.customer_lifetime_revenue(_current(_src(spark, source_dir)))


def new_vs_returning_customers_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs_history.new_vs_returning_customers_month(_current(_src(spark, source_dir)))


def jobs_revenue_by_business_unit_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs_history.jobs_revenue_by_business_unit_month(_current(_src(spark, source_dir)))


def approx_revenue_quantiles_by_business_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs_history.approx_revenue_quantiles_by_business_unit(_current(_src(spark, source_dir)))


def monthly_revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return jobs_history.monthly_revenue_restatement(s.read("raw_jobs"), s.read("business_units"))


# ---------------------------------------------------------------- data quality


def validate_raw_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return quality.validate_raw_inputs(s.read("raw_jobs"), s.read("raw_calls"), s.read("raw_forms"))


def duplicate_job_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_job_report(_src(spark, source_dir).read("raw_jobs"))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return quality.late_arrival_report(s.read("raw_jobs"), s.read("raw_calls"), s.read("raw_forms"))


def late_rows_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows arriving more than a week late, written to the shared quarantine table."""
    target = f"{_output_root(spark, source_dir)}/quarantine/late_rows"
    return refresh.quarantine_late_rows(_src(spark, source_dir), target)


def refresh_clean_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the three cleaned tables in the shared folder; one summary row per table."""
    return refresh.refresh_clean_tables(_src(spark, source_dir), f"{_output_root(spark, source_dir)}/clean", run_date())


def mapping_coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return quality.mapping_coverage_report(
        s.read("raw_calls"), s.read("raw_forms"), s.read("call_mapping"), s.read("form_mapping")
    )


def unmapped_business_units(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return quality.unmapped_business_units(_jobs(s), s.read("business_units"))


def gclid_reuse_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return quality.gclid_reuse_report(s.read("raw_calls"), s.read("raw_forms"))


def repeat_caller_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return quality.repeat_caller_report(_calls(s), _jobs(s))


# ---------------------------------------------------------------- touches


def touch_sessionization(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return touches.touch_sessionization(_calls(s), _forms(s))


def calls_by_hour_of_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return touches.calls_by_hour_of_week(_calls(_src(spark, source_dir)))


def approx_distinct_callers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return touches.approx_distinct_callers_daily(_calls(_src(spark, source_dir)))


def approx_distinct_keywords_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    return touches.approx_distinct_keywords_by_campaign(_src(spark, source_dir).read("keyword_metrics"))


def approx_top_keywords_by_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    return touches.top_keywords_by_clicks(_src(spark, source_dir).read("keyword_metrics"))


def paid_lead_cohort_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return touches.paid_lead_cohort_conversion(_calls(s), _jobs(s))


# ---------------------------------------------------------------- attribution models


def _job_touches(s: Sources) -> DataFrame:
    return attribution.job_touches(_current(s), _calls(s), _forms(s))


def last_touch_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.last_touch_attribution(_job_touches(_src(spark, source_dir)))


def first_touch_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.first_touch_attribution(_job_touches(_src(spark, source_dir)))


def linear_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.linear_attribution(_job_touches(_src(spark, source_dir)))


def time_decay_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.time_decay_attribution(_job_touches(_src(spark, source_dir)))


def position_based_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.position_based_attribution(_job_touches(_src(spark, source_dir)))


def attribution_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.attribution_model_comparison(_job_touches(_src(spark, source_dir)))


def touch_paths_per_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.touch_paths_per_job(_job_touches(_src(spark, source_dir)))


def top_conversion_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.top_conversion_paths(attribution.touch_paths_per_job(_job_touches(_src(spark, source_dir))))


# ---------------------------------------------------------------- identity


def customer_identity_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return identity.customer_identity_graph(_jobs(s), s.read("touch_contacts"))


def household_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return identity.household_revenue(_jobs(s), s.read("touch_contacts"))


# ---------------------------------------------------------------- data-driven channel credit


def shapley_channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return channel_models.shapley_channel_attribution(_job_touches(_src(spark, source_dir)))


def markov_chain_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    # Both the paths and the revenue come from the touches, so they are found once and stored.
    ensure_checkpoint_dir(spark)
    touches = _job_touches(s).select("job_id", "position", "touches", "touch_placement", "jobs_total_revenue").checkpoint()
    transitions = channel_models.path_transitions(touches, _current(s), _calls(s), _forms(s))
    converted = touches.where(F.col("position") == 1).select("jobs_total_revenue")
    return channel_models.markov_chain_attribution(transitions, converted)
