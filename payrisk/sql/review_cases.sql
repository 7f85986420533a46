select transaction_id, user_id, merchant_id, amount, fraud_score,
       list_filter([case when fraud_score between 70 and 89 then 'score' end,
                    case when amount > 5000 then 'amount' end], lambda x: x is not null) as reasons,
       coalesce((select list(distinct rule_triggered order by rule_triggered)
                 from fraud_events e where e.transaction_id = t.transaction_id), []) as rules,
       case when placed then payments else 0 end as earlier_payments,
       case when placed then frauds else 0 end as earlier_frauds,
       exists (select 1 from disputes d where d.transaction_id = t.transaction_id) as disputed
from (select *, user_id is not null and created_at is not null as placed,
             count(*) over earlier as payments, count(*) filter (where is_fraud) over earlier as frauds
      from transactions
      window earlier as (partition by user_id order by created_at nulls last
                         range between unbounded preceding and interval 1 microsecond preceding)) t
where fraud_score between 70 and 89 or amount > 5000
