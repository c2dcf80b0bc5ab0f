"""Every runnable job by name, each a function of (spark, data_dir)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from timeclerk.plans import approximate, attendance, closing, corrections, integrity, loading, models, month_view, punches, reporting

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Monthly and historical reports.
    "monthly_summary": reporting.monthly_summary,
    "late_arrivals": reporting.late_arrivals,
    "absentees_on_date": reporting.absentees_on_date,
    "monthly_work_hours_top": reporting.monthly_work_hours_top,
    "department_kpis": reporting.department_kpis,
    "role_presence_kpis": reporting.role_presence_kpis,
    "low_presence": reporting.low_presence,
    "attendance_month_view": reporting.attendance_month_view,
    "attendance_month_slice": reporting.attendance_month_slice,
    "recorded_days_summary": reporting.recorded_days_summary,
    "daily_department_presence": reporting.daily_department_presence,
    "late_arrivals_by_department": reporting.late_arrivals_by_department,
    "shift_lateness_profile": reporting.shift_lateness_profile,
    "department_month_hours": reporting.department_month_hours,
    "headcount_by_department": reporting.headcount_by_department,
    "shift_coverage": reporting.shift_coverage,
    "overtime_by_employee": reporting.overtime_by_employee,
    "monthly_work_minutes": reporting.monthly_work_minutes,
    "range_work_hours": reporting.range_work_hours,
    "attendance_total_hours": reporting.attendance_total_hours,
    # Reference-table loads.
    "load_lookup_tables": loading.load_lookup_tables,
    "load_employees": loading.load_employees,
    # Attendance load, rules, roster and record lists.
    "ingest_attendance": attendance.ingest_attendance,
    "classify_by_shift_history": attendance.classify_by_shift_history,
    "fill_clocks_from_punches": attendance.fill_clocks_from_punches,
    "classify_status": attendance.classify_status,
    "default_clock_out": attendance.default_clock_out,
    "recompute_status_backfill": attendance.recompute_status_backfill,
    "recompute_status_preserving": attendance.recompute_status_preserving,
    "override_status_range": attendance.override_status_range,
    "record_no_shows": attendance.record_no_shows,
    "import_missing_days_from_punches": attendance.import_missing_days_from_punches,
    "business_days": attendance.business_days,
    "expected_roster": attendance.expected_roster,
    "daily_work_minutes": attendance.daily_work_minutes,
    "no_show_days": attendance.no_show_days,
    "monthly_summary_with_no_shows": attendance.monthly_summary_with_no_shows,
    "leave_against_requests": attendance.leave_against_requests,
    "weekend_holiday_work": attendance.weekend_holiday_work,
    "negative_work_minutes": attendance.negative_work_minutes,
    "records_before_hire": attendance.records_before_hire,
    "employee_month_records": attendance.employee_month_records,
    "late_streaks": attendance.late_streaks,
    "absence_streaks": attendance.absence_streaks,
    "audit_sample_records": attendance.audit_sample_records,
    "duplicate_employee_days": attendance.duplicate_employee_days,
    "quarantine_summary": attendance.quarantine_summary,
    # Badge punches.
    "ingest_clock_punches": punches.ingest_clock_punches,
    "correct_device_clocks": punches.correct_device_clocks,
    "derive_attendance_from_punches": punches.derive_attendance_from_punches,
    "reconcile_attendance_with_punches": punches.reconcile_attendance_with_punches,
    "work_intervals_from_punches": punches.work_intervals_from_punches,
    "peak_people_on_site": punches.peak_people_on_site,
    "buddy_punch_pairs": punches.buddy_punch_pairs,
    "double_tap_punches": punches.double_tap_punches,
    "device_hourly_traffic": punches.device_hourly_traffic,
    "late_uploaded_punches": punches.late_uploaded_punches,
    "unknown_badge_punches": punches.unknown_badge_punches,
    # Integrity and key maintenance.
    "check_not_null": integrity.check_not_null,
    "check_unique": integrity.check_unique,
    "check_salary_positive": integrity.check_salary_positive,
    "check_enum": integrity.check_enum,
    "check_length": integrity.check_length,
    "check_foreign_keys": integrity.check_foreign_keys,
    "validate_all_tables": integrity.validate_all_tables,
    "role_department_mismatch": integrity.role_department_mismatch,
    "delete_departments_restrict": integrity.delete_departments_restrict,
    "delete_employees_cascade": integrity.delete_employees_cascade,
    "rekey_departments_cascade": integrity.rekey_departments_cascade,
    "insert_holidays_ignore": integrity.insert_holidays_ignore,
    # Corrections.
    "apply_attendance_corrections": corrections.apply_attendance_corrections,
    "latest_correction_per_record": corrections.latest_correction_per_record,
    "refresh_month_view": month_view.refresh_month_view,
    "corrections_audit": corrections.corrections_audit,
    # Approximate dashboards.
    "approx_daily_attendees": approximate.approx_daily_attendees,
    "approx_arrival_quantiles": approximate.approx_arrival_quantiles,
    "approx_device_people": approximate.approx_device_people,
    "approx_busiest_devices": approximate.approx_busiest_devices,
    # Period jobs.
    "month_end_close": closing.month_end_close,
    "month_changes_after_close": closing.month_changes_after_close,
    "backfill_by_month_resumable": closing.backfill_by_month_resumable,
    # Models.
    "absence_risk_model": models.absence_risk_model,
    "late_arrival_forecast": models.late_arrival_forecast,
    "arrival_anomaly_scores": models.arrival_anomaly_scores,
}
