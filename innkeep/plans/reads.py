"""Read jobs of ``(spark, data_dir)``: reports, listings, lookups and intervals.

Each job opens the tables of ``data_dir`` lazily and calls one operator;
little runs until the caller acts on the returned DataFrame.  Parameters of the
desk (the business day, the report range) are keyword arguments with the
defaults used by the front office.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep import AS_OF
from innkeep.operators import activity, availability, billing, controls, directory, estimates, identity
from innkeep.operators import packages, quotes, reports, yield_reports
from innkeep.sources.tables import open_tables

RANGE_START = "2025-01-01 00:00:00"
RANGE_END = "2025-03-31 00:00:00"


def _t(spark, data_dir):
    return open_tables(spark, data_dir)


# reports
def room_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.room_status_summary(_t(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_summary(_t(spark, data_dir))


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_day(_t(spark, data_dir))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_month(_t(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_trend(_t(spark, data_dir))


def revenue_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_structure(_t(spark, data_dir))


def revenue_range_summary(spark: SparkSession, data_dir: str, start: str = RANGE_START,
                          end: str = RANGE_END) -> DataFrame:
    return reports.revenue_range_summary(_t(spark, data_dir), start, end)


def revenue_invoices(spark: SparkSession, data_dir: str, start: str = RANGE_START,
                     end: str = RANGE_END) -> DataFrame:
    return reports.revenue_invoices(_t(spark, data_dir), start, end)


def occupancy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.occupancy_rate(_t(spark, data_dir))


def occupancy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.occupancy_by_month(_t(spark, data_dir))


def room_type_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.room_type_popularity(_t(spark, data_dir))


def booking_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.booking_trend(_t(spark, data_dir))


def top_nationalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_nationalities(_t(spark, data_dir))


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_stats(_t(spark, data_dir))


def customer_dashboard(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return reports.customer_dashboard(_t(spark, data_dir), as_of)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_counts(_t(spark, data_dir))


# directory
def list_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.list_rooms(_t(spark, data_dir))


def housekeeping_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.housekeeping_queue(_t(spark, data_dir))


def list_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.list_customers(_t(spark, data_dir))


def list_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.list_employees(_t(spark, data_dir))


def list_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.list_services(_t(spark, data_dir))


def lookup_rooms_by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.lookup_rooms_by_number(_t(spark, data_dir))


def lookup_invoices_by_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.lookup_invoices_by_booking(_t(spark, data_dir))


def scope_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.scope_rows(_t(spark, data_dir))


def authorize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.authorize_requests(_t(spark, data_dir))


def enrich_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.enrich_country(_t(spark, data_dir))


# billing reads
def booking_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.booking_list(_t(spark, data_dir))


def booking_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.booking_detail(_t(spark, data_dir))


def invoice_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.invoice_list(_t(spark, data_dir))


def group_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.group_bookings(_t(spark, data_dir))


def group_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.group_invoices(_t(spark, data_dir))


def unpaid_group_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.unpaid_group_invoices(_t(spark, data_dir))


def service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.service_lines(_t(spark, data_dir))


def invoice_service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.invoice_service_lines(_t(spark, data_dir))


def booking_service_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.booking_service_totals(_t(spark, data_dir))


def outstanding_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.outstanding_balances(_t(spark, data_dir))


def group_billing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.group_billing_summary(_t(spark, data_dir))


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.invoice_reconciliation(_t(spark, data_dir))


def service_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.service_revenue_by_month(_t(spark, data_dir))


def room_type_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.room_type_revenue_by_month(_t(spark, data_dir))


# intervals
def available_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.available_rooms(_t(spark, data_dir))


def booking_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.booking_conflicts(_t(spark, data_dir))


def overlapping_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.overlapping_bookings(_t(spark, data_dir))


def daily_room_nights(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    return availability.daily_room_nights(_t(spark, data_dir), year)


def arrivals_departures(spark: SparkSession, data_dir: str, first: str = AS_OF,
                        days: int = 14) -> DataFrame:
    return availability.arrivals_departures(_t(spark, data_dir), first, days)


def room_status_drift(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return availability.room_status_drift(_t(spark, data_dir), as_of)


def in_house_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.in_house_guests(_t(spark, data_dir))


# activity and identity
def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.audit_trail(_t(spark, data_dir))


def staff_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.staff_activity(_t(spark, data_dir))


def audit_activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.audit_activity_by_hour(_t(spark, data_dir))


def recent_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.recent_activities(_t(spark, data_dir))


def resolve_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.resolve_accounts(_t(spark, data_dir))


def existing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.existing_customers(_t(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.customer_identity_clusters(_t(spark, data_dir))


# estimates
def approx_monthly_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_monthly_guests(_t(spark, data_dir))


def approx_stay_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_stay_length_quantiles(_t(spark, data_dir))


def cancellation_propensity(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return estimates.cancellation_propensity(_t(spark, data_dir), as_of)


# revenue management
def room_yield_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return yield_reports.room_yield_by_month(_t(spark, data_dir))


def guest_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return yield_reports.guest_lifetime_value(_t(spark, data_dir))


def housekeeping_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    return yield_reports.housekeeping_turnaround(_t(spark, data_dir))


def invoice_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.invoice_documents(_t(spark, data_dir))


def own_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.own_profiles(_t(spark, data_dir))


def revenue_on_day(spark: SparkSession, data_dir: str, day: str = AS_OF) -> DataFrame:
    """Paid revenue of one business day (created or paid that day)."""
    return reports.revenue_on_day(_t(spark, data_dir), day)


def revenue_in_month(spark: SparkSession, data_dir: str, year: int = 2025,
                     month: int = 7) -> DataFrame:
    """Paid revenue of invoices created in one calendar month."""
    return reports.revenue_in_month(_t(spark, data_dir), year, month)


def lookup_customers_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.lookup_customers_by_id(_t(spark, data_dir))


def lookup_employees_by_username(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.lookup_employees_by_username(_t(spark, data_dir))


def room_type_pickup(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return reports.room_type_pickup(_t(spark, data_dir), as_of)


def quoted_price_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.quoted_price_differences(_t(spark, data_dir))


def room_demand_forecast(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return estimates.room_demand_forecast(_t(spark, data_dir), as_of)


# controls
def audit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return controls.audit_gaps(_t(spark, data_dir))


def night_audit(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return controls.night_audit(_t(spark, data_dir), as_of)


def guest_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return yield_reports.guest_return_cohorts(_t(spark, data_dir))


def service_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    return packages.service_packages(_t(spark, data_dir))
