"""Registry of all jobs, keyed by their command-line name."""

from dialbook.campaigns.call_lists import (
    dial_numbers,
    household_contacts,
    non_user_call_list,
    opt_out_suppression,
)
from dialbook.campaigns.call_log import call_sheet_import, phone_corrections
from dialbook.campaigns.effect import campaign_control_group, campaign_conversion
from dialbook.campaigns.experiments import campaign_lift
from dialbook.campaigns.queue import call_queue
from dialbook.campaigns.reports import district_coverage, plan_revenue, usage_rate_cube
from dialbook.changes.backfill import contact_list_backfill
from dialbook.changes.contacts import contact_list_incremental
from dialbook.changes.holders import holder_state_history, holders_merge
from dialbook.linkage.families import linked_contract_groups, referral_distance
from dialbook.linkage.identities import person_identity_clusters, similar_name_pairs
from dialbook.models.cancellation import cancellation_risk
from dialbook.models.forecast import conversation_volume_forecast
from dialbook.models.matching import person_match_model
from dialbook.models.propensity import usage_propensity
from dialbook.models.recommendations import service_recommendations
from dialbook.models.segments import holder_segments
from dialbook.models.topics import conversation_topic_model
from dialbook.models.uplift import call_uplift_model
from dialbook.plans.contacts import contact_list
from dialbook.plans.holders import (
    address_clean,
    effective_price,
    eligible_holders,
    holder_tenure,
)
from dialbook.plans.people import base_people, person_ages, phone_clean
from dialbook.plans.service_use import usage_counts, usage_flags
from dialbook.publishing.publish import contact_list_publish, sheet_render_publish
from dialbook.publishing.stored_query import stored_query_publish
from dialbook.publishing.tabs import contact_list_by_city, contact_list_tabs
from dialbook.publishing.workbook import stored_query_batch, workbook_tab_refresh
from dialbook.quality.duplicates import duplicate_people, shared_phones
from dialbook.quality.exclusions import contact_rejects, eligibility_rule_overlap
from dialbook.quality.lateness import late_arrival_report
from dialbook.quality.profile import contact_list_profile
from dialbook.quality.repairs import city_spelling_repair, stored_age_audit
from dialbook.quality.sheets import sheet_header_audit
from dialbook.sketches.users import approx_service_users, approx_usage_flags
from dialbook.sketches.values import (
    approx_duration_quantiles,
    approx_placeholder_values,
)
from dialbook.sources.sheets import sheet_read
from dialbook.sources.snapshot import source_snapshot
from dialbook.sources.validation import source_validation
from dialbook.streaming.cancellations import stream_cancellation_contacts
from dialbook.streaming.contacts import stream_holder_contacts
from dialbook.streaming.ingest import stream_history_ingest
from dialbook.streaming.sessions import stream_conversation_sessions
from dialbook.streaming.totals import stream_topic_hourly, stream_usage_flags
from dialbook.usage.attribution import usage_by_plan_in_force
from dialbook.usage.holders import contact_preferences, first_use_cohorts, usage_recency
from dialbook.usage.topics import (
    frequent_topic_sets,
    top_topics_per_plan,
    topic_transitions,
)
from dialbook.usage.trends import daily_usage_trend, monthly_user_flow

JOBS = {
    job.__name__: job
    for job in (
        contact_list,
        eligible_holders,
        base_people,
        phone_clean,
        address_clean,
        person_ages,
        holder_tenure,
        effective_price,
        usage_counts,
        usage_flags,
        contact_list_publish,
        stored_query_publish,
        sheet_render_publish,
        contact_list_tabs,
        contact_list_by_city,
        workbook_tab_refresh,
        stored_query_batch,
        sheet_read,
        source_snapshot,
        source_validation,
        non_user_call_list,
        household_contacts,
        dial_numbers,
        opt_out_suppression,
        campaign_control_group,
        call_queue,
        campaign_conversion,
        campaign_lift,
        call_sheet_import,
        phone_corrections,
        usage_rate_cube,
        plan_revenue,
        district_coverage,
        contact_rejects,
        eligibility_rule_overlap,
        contact_list_profile,
        shared_phones,
        duplicate_people,
        stored_age_audit,
        city_spelling_repair,
        late_arrival_report,
        sheet_header_audit,
        usage_recency,
        first_use_cohorts,
        contact_preferences,
        monthly_user_flow,
        top_topics_per_plan,
        daily_usage_trend,
        topic_transitions,
        frequent_topic_sets,
        usage_by_plan_in_force,
        holders_merge,
        holder_state_history,
        contact_list_incremental,
        contact_list_backfill,
        stream_history_ingest,
        stream_usage_flags,
        stream_holder_contacts,
        stream_topic_hourly,
        stream_conversation_sessions,
        stream_cancellation_contacts,
        approx_service_users,
        approx_duration_quantiles,
        approx_placeholder_values,
        approx_usage_flags,
        similar_name_pairs,
        person_identity_clusters,
        linked_contract_groups,
        referral_distance,
        usage_propensity,
        cancellation_risk,
        conversation_topic_model,
        holder_segments,
        service_recommendations,
        conversation_volume_forecast,
        person_match_model,
        call_uplift_model,
    )
}
